SELECT name AS schema_name,
       len(field_names)::INT AS field_count,
       strlen(layout_buffer) / 2 AS layout_size_bytes,
       count(*) AS total_attestations,
       count(*) FILTER (is_tokenized = 1) AS tokenized_attestations,
       if(field_count = 0, 'Infinity'::DOUBLE, round_even(count(*) / field_count, 2))
           AS attestations_per_field,
       coalesce(array_to_string(field_names, ', '), '') AS field_structure
FROM (FROM schemas_raw WHERE instruction_type = 'createSchema')
LEFT JOIN (
    FROM attestations_raw
    WHERE instruction_type IN ('createAttestation', 'createTokenizedAttestation')
) USING (schema_pda)
GROUP BY schema_pda, schema_name, field_count, layout_size_bytes, field_structure
