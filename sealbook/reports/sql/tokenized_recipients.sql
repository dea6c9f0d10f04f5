SELECT name AS schema_name, token_name, token_symbol,
       count(*) AS tokenized_attestations,
       count(DISTINCT recipient) AS unique_recipients,
       count(DISTINCT attestation_mint) AS unique_mints,
       avg(strlen(claim_data)) AS avg_claim_size,
       max(claim_data)[:200] AS sample_claim_data,
       min(a.timestamp) AS first_issued,
       max(a.timestamp) AS last_issued
FROM attestations_raw a
JOIN schemas_raw s USING (schema_pda)
WHERE s.instruction_type = 'createSchema'
  AND a.instruction_type = 'createTokenizedAttestation'
  AND token_name <> ''
GROUP BY ALL
