-- Each rule with its parameters taken out of the JSON.
SELECT rule_type, violation_severity, active,
       CASE WHEN json_type(params, '$.threshold') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
            THEN regexp_extract(params, '"threshold"\s*:\s*([^\s,}]+)', 1) ELSE '5000' END AS threshold,
       CASE WHEN json_type(params, '$.multiple') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
            THEN json_extract_string(params, '$.multiple')::DECIMAL(28, 8) END AS multiple,
       [entry::VARCHAR::DECIMAL(38, 8) FOR entry IN json_extract(params, '$.blacklist[*]')
        IF json_type(entry) IN ('UBIGINT', 'BIGINT', 'DOUBLE')] AS blacklist
FROM validation_rules
