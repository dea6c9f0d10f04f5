WITH history AS (
    SELECT *, instruction_type IN ('createSchema', 'changeSchemaVersion') AS defines,
           row_number() OVER (ORDER BY slot, NOT defines, s) AS place
    FROM schemas_raw s
    UNION ALL BY NAME
    SELECT schema_pda, slot, mint_pda, max_size, row_number() OVER (ORDER BY t) AS place
    FROM tokenization_raw t
)
SELECT schema_pda,
       arg_max(credential_pda, place) FILTER (defines) AS credential_pda,
       arg_max(name, place) FILTER (defines) AS name,
       arg_max(field_names, place) FILTER (defines) AS field_names,
       arg_max(description, place) FILTER (defines OR instruction_type = 'changeSchemaDescription')
           AS description,
       arg_max(is_paused, place) FILTER (defines OR instruction_type = 'changeSchemaStatus')
           AS is_paused,
       arg_max(mint_pda, place) AS mint_pda,
       arg_max(max_size, place) AS max_size,
       max(slot) AS updated_slot
FROM history
WHERE schema_pda <> ''
GROUP BY schema_pda
