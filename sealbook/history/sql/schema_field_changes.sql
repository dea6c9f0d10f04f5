WITH definitions AS (
    SELECT * FROM schemas_raw s
    WHERE instruction_type IN ('createSchema', 'changeSchemaVersion') AND schema_pda <> ''
    QUALIFY row_number() OVER (PARTITION BY schema_pda ORDER BY s) = 1
),
fields AS (
    SELECT schema_pda, field_name, min(place)::INT AS place,
           CASE WHEN length(layout_buffer) >= 2 * min(place) + 2
                THEN substr(layout_buffer, 2 * min(place) + 1, 2) END AS code
    FROM (
        SELECT schema_pda, layout_buffer, unnest(field_names) AS field_name,
               unnest(range(len(field_names))) AS place
        FROM definitions
    )
    GROUP BY schema_pda, field_name, layout_buffer
),
named AS (
    SELECT DISTINCT v.schema_pda, p.schema_pda AS parent_schema_pda, f.field_name
    FROM definitions v
    JOIN definitions p ON p.schema_pda = v.existing_schema_pda
    JOIN fields f ON f.schema_pda IN (v.schema_pda, p.schema_pda)
    WHERE v.instruction_type = 'changeSchemaVersion'
)
SELECT named.*,
       CASE WHEN o.place IS NULL THEN 'added'
            WHEN n.place IS NULL THEN 'removed'
            WHEN o.code IS DISTINCT FROM n.code THEN 'retyped'
            WHEN o.place <> n.place THEN 'moved'
            ELSE 'kept' END AS change,
       o.place AS old_index, n.place AS new_index, o.code AS old_type, n.code AS new_type
FROM named
LEFT JOIN fields o ON o.schema_pda = named.parent_schema_pda AND o.field_name = named.field_name
LEFT JOIN fields n ON n.schema_pda = named.schema_pda AND n.field_name = named.field_name
