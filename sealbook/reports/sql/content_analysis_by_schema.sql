SELECT name AS schema_name,
       count(*) AS total_attestations,
       avg(strlen(claim_data)) AS avg_claim_size,
       min(strlen(claim_data))::INT AS min_claim_size,
       max(strlen(claim_data))::INT AS max_claim_size,
       count(*) FILTER (starts_with(claim_data, '{')) AS json_format_count,
       count(*) FILTER (regexp_full_match(claim_data, '([0-9a-fA-F]{2})+')) AS hex_format_count,
       round_even(100 * json_format_count / total_attestations, 1) AS json_percentage,
       coalesce(array_to_string(field_names, ', '), '') AS expected_fields
FROM attestations_raw a
JOIN schemas_raw s USING (schema_pda)
WHERE s.instruction_type = 'createSchema'
  AND a.instruction_type IN ('createAttestation', 'createTokenizedAttestation')
GROUP BY schema_pda, schema_name, expected_fields
