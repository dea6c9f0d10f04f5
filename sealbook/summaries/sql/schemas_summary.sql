SELECT to_timestamp(floor(epoch(timestamp) / 3600) * 3600) AS hour, credential_pda,
       count(*) AS total_schemas, count(*) FILTER (is_paused = 0) AS active_schemas
FROM schemas_raw
WHERE instruction_type = 'createSchema'
GROUP BY ALL
