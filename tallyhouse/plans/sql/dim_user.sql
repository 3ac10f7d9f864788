WITH aged AS (
    SELECT *, CASE WHEN date_of_birth <= DATE '2025-03-15'
                   THEN (20250315 - strftime(date_of_birth, '%Y%m%d')::INTEGER) // 10000
                   ELSE -((strftime(date_of_birth, '%Y%m%d')::INTEGER - 20250316) // 10000) END AS age
    FROM app_users
), staged AS (
    SELECT *, 1 + len([low FOR low IN [18, 25, 35, 45, 55, 65] IF low <= age]) AS stage FROM aged
)
SELECT user_id AS user_key, first_name, last_name, date_of_birth, sex, age::INTEGER AS age_in_years,
       CASE WHEN age < 0 THEN 'N/A' WHEN age >= 70 THEN '70+' ELSE (age // 10 * 10) || '-' || (age // 10 * 10 + 9) END
           AS age_bucket_decade,
       ['<18', '18-24', '25-34', '35-44', '45-54', '55-64', '65+'][stage] AS age_bucket_life_stage,
       ['Children', 'Young Adults', 'Early Career', 'Mid Career / Young Families', 'Established', 'Pre-Retirement',
        'Retirement / Seniors'][stage] AS age_bucket_life_stage_name
FROM staged
UNION ALL SELECT -1, 'N/A', 'N/A', DATE '1900-01-01', 'X', NULL, NULL, NULL, NULL
