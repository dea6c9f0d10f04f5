WITH counted(summary, timestamp, group_key, flag) AS (
    SELECT 'credentials', timestamp, authority, NULL FROM credentials_raw
    WHERE instruction_type = 'createCredential'
    UNION ALL
    SELECT 'schemas', timestamp, credential_pda, is_paused = 0 FROM schemas_raw
    WHERE instruction_type = 'createSchema'
    UNION ALL
    SELECT 'attestations', timestamp, schema_pda, is_tokenized = 1 FROM attestations_raw
    WHERE instruction_type IN ('createAttestation', 'createTokenizedAttestation')
)
SELECT summary, to_timestamp(floor(epoch(timestamp) / 3600) * 3600) AS hour, group_key,
       count(*) AS total, sum(flag::INT)::BIGINT AS flagged
FROM counted
GROUP BY ALL
