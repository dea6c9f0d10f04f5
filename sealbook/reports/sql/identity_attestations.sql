SELECT name AS schema_name,
       count(*) AS identity_attestations,
       array_to_string(field_names, ', ') AS identity_fields,
       count(*) FILTER (is_tokenized = 1) AS tokenized_identities,
       avg(strlen(claim_data)) AS avg_identity_data_size,
       min(a.timestamp) AS first_identity_attestation,
       max(a.timestamp) AS latest_identity_attestation
FROM attestations_raw a
JOIN schemas_raw s USING (schema_pda)
WHERE s.instruction_type = 'createSchema'
  AND a.instruction_type IN ('createAttestation', 'createTokenizedAttestation')
  AND list_bool_or(
      [regexp_matches(f, 'name|id|document|birth|nationality|gender') FOR f IN field_names])
GROUP BY schema_pda, schema_name, identity_fields
