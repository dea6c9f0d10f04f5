SELECT name, len(field_names)::INT AS field_count, strlen(layout_buffer) / 2 AS layout_size_bytes,
       coalesce(array_to_string(field_names, ', '), '') AS fields, timestamp AS created_at
FROM schemas_raw
WHERE instruction_type = 'createSchema'
ORDER BY field_count DESC, layout_size_bytes DESC, created_at, name, fields
LIMIT 10
