SELECT process_status, count(*) AS loads, (SELECT count(*) FROM loading_processes) AS all_loads
FROM loading_processes
GROUP BY process_status
