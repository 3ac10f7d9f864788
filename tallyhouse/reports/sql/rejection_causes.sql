-- uses: retried_records
SELECT coalesce(source_system_name, 'N/A') AS source_system_name, cause, count(*) AS records,
       count(DISTINCT load_id) AS loads
FROM (
    SELECT load_id, unnest(string_split(coalesce(nullif(faults, ''), error_type, 'N/A'), ',')) AS cause
    FROM retried_records
)
LEFT JOIN loading_processes USING (load_id)
LEFT JOIN source_systems USING (source_system_id)
GROUP BY 1, 2
