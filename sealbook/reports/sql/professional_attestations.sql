SELECT name AS schema_name,
       count(*) AS professional_attestations,
       array_to_string(field_names, ', ') AS professional_fields,
       count(*) FILTER (is_tokenized = 1) AS tokenized_professional,
       count(DISTINCT a.authority) AS issuing_authorities,
       avg((expiry - epoch(a.timestamp)) / 86400) FILTER (expiry > 0) AS avg_validity_days
FROM attestations_raw a
JOIN schemas_raw s USING (schema_pda)
WHERE s.instruction_type = 'createSchema'
  AND a.instruction_type IN ('createAttestation', 'createTokenizedAttestation')
  AND list_bool_or(
      [regexp_matches(f, 'company|position|job|career|work|employment') FOR f IN field_names])
GROUP BY schema_pda, schema_name, professional_fields
