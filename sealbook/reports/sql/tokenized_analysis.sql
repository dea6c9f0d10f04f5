SELECT token_name, token_symbol, count(*) AS attestation_count,
       count(DISTINCT recipient) AS unique_recipients, count(DISTINCT schema_pda) AS schemas_used,
       avg(mint_account_space) AS avg_mint_space,
       min(timestamp) AS first_tokenized, max(timestamp) AS last_tokenized
FROM attestations_raw
WHERE instruction_type = 'createTokenizedAttestation' AND token_name <> ''
GROUP BY ALL
