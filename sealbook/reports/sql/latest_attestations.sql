SELECT slot, timestamp, credential_pda, schema_pda, authority, claim_data, expiry
FROM attestations_raw
ORDER BY slot DESC, timestamp, credential_pda, schema_pda, authority, claim_data, expiry
LIMIT 10
