SELECT name AS schema_name, attestation_pda, a.authority,
       claim_data[:200] AS claim_sample,
       strlen(claim_data)::INT AS claim_length,
       if(starts_with(claim_data, '{'), 'JSON',
          if(regexp_full_match(claim_data, '([0-9a-fA-F]{2})+'), 'HEX', 'TEXT')) AS data_format,
       expiry, is_tokenized, a.timestamp
FROM attestations_raw a
JOIN schemas_raw s USING (schema_pda)
WHERE s.instruction_type = 'createSchema'
  AND a.instruction_type IN ('createAttestation', 'createTokenizedAttestation')
ORDER BY a.timestamp DESC, attestation_pda, schema_name, a.authority, claim_sample, claim_length,
         data_format, expiry, is_tokenized
LIMIT 15
