-- Today's amount threshold.
-- uses: rule_settings
SELECT coalesce(min(threshold), '5000')::DECIMAL(30, 2) AS threshold
FROM rule_settings
WHERE rule_type = 'amount_threshold'
