SELECT name AS schema_name, s.credential_pda,
       count(*) AS total_attestations,
       count(*) FILTER (is_tokenized = 1) AS tokenized_count,
       count(*) FILTER (is_tokenized = 0) AS regular_count,
       round_even(100 * tokenized_count / total_attestations, 1) AS tokenization_rate,
       min(a.timestamp) AS first_attestation,
       max(a.timestamp) AS last_attestation
FROM attestations_raw a
JOIN schemas_raw s USING (schema_pda)
WHERE s.instruction_type = 'createSchema'
  AND a.instruction_type IN ('createAttestation', 'createTokenizedAttestation')
GROUP BY name, s.credential_pda
