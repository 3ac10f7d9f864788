-- uses: view_client
SELECT scheme, age_group,
       nullif(count(*) FILTER (currency_code = 'HKD'), 0) AS hkd,
       nullif(count(*) FILTER (currency_code = 'PHP'), 0) AS php,
       nullif(count(*) FILTER (currency_code = 'USD'), 0) AS usd,
       nullif(count(*) FILTER (currency_code = 'EUR'), 0) AS eur,
       nullif(count(*) FILTER (currency_code = 'GBP'), 0) AS gbp,
       nullif(count(*) FILTER (currency_code NOT IN ('HKD', 'PHP', 'USD', 'EUR', 'GBP')), 0) AS other_currency
FROM (
    SELECT 'decade' AS scheme, sender_age_bucket_decade AS age_group, currency_code FROM view_client
    UNION ALL SELECT 'life_stage', sender_age_bucket_stage, currency_code FROM view_client
)
GROUP BY scheme, age_group
