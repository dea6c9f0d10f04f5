WITH history AS (
    SELECT DISTINCT *,
           instruction_type IN ('createSchema', 'changeSchemaVersion') AS defines,
           defines OR instruction_type = 'changeSchemaDescription' AS describes,
           defines OR instruction_type = 'changeSchemaStatus' AS switches
    FROM schemas_raw
    WHERE schema_pda <> ''
)
SELECT slot, timestamp, instruction_type, transaction_hash, schema_pda,
       coalesce(last_value(if(defines, name, NULL) IGNORE NULLS) OVER so_far, '') AS name,
       coalesce(last_value(if(describes, description, NULL) IGNORE NULLS) OVER so_far, '')
           AS description,
       coalesce(last_value(if(describes, description, NULL) IGNORE NULLS) OVER earlier, '')
           AS previous_description,
       coalesce(last_value(if(defines, layout_buffer, NULL) IGNORE NULLS) OVER so_far, '')
           AS layout_buffer,
       coalesce(last_value(if(defines, field_names, NULL) IGNORE NULLS) OVER so_far, [])
           AS field_names,
       coalesce(last_value(if(switches, is_paused, NULL) IGNORE NULLS) OVER so_far, 0) AS is_paused,
       coalesce(last_value(if(switches, is_paused, NULL) IGNORE NULLS) OVER earlier, 0)
           AS previous_status
FROM history
WINDOW so_far AS (PARTITION BY schema_pda ORDER BY slot, NOT defines, history),
       earlier AS (PARTITION BY schema_pda ORDER BY slot, NOT defines, history
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
