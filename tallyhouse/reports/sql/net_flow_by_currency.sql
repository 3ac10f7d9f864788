-- uses: net_flow_30d
SELECT user_name,
       sum(net_flow) FILTER (currency_code = 'HKD') AS hkd,
       sum(net_flow) FILTER (currency_code = 'PHP') AS php,
       sum(net_flow) FILTER (currency_code = 'USD') AS usd,
       sum(net_flow) FILTER (currency_code = 'EUR') AS eur,
       sum(net_flow) FILTER (currency_code = 'GBP') AS gbp,
       sum(net_flow) FILTER (currency_code NOT IN ('HKD', 'PHP', 'USD', 'EUR', 'GBP')) AS other_currency
FROM net_flow_30d
GROUP BY user_name
