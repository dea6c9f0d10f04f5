WITH RECURSIVE definitions AS (
    SELECT * FROM schemas_raw s
    WHERE instruction_type IN ('createSchema', 'changeSchemaVersion')
    QUALIFY row_number() OVER (PARTITION BY schema_pda ORDER BY s) = 1
),
parents AS (
    SELECT schema_pda AS child, existing_schema_pda AS parent
    FROM definitions
    WHERE instruction_type = 'changeSchemaVersion' AND '' NOT IN (schema_pda, existing_schema_pda)
),
walks(schema_pda, path) AS (
    SELECT schema_pda, [schema_pda] FROM definitions
    UNION ALL
    SELECT schema_pda, list_append(path, parent)
    FROM walks
    JOIN parents ON child = path[-1]
    WHERE NOT list_contains(path, parent)
)
SELECT own.schema_pda, path[-1] AS root_schema_pda, (len(path) - 1)::INT AS depth,
       root.name AS root_name, own.schema_pda NOT IN (SELECT parent FROM parents) AS is_latest
FROM definitions own
LEFT JOIN (FROM walks ANTI JOIN parents ON child = path[-1]) ended USING (schema_pda)
LEFT JOIN definitions root ON root.schema_pda = path[-1]
WHERE own.schema_pda <> ''
