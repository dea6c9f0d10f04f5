WITH mentions(kind, address, slot) AS (
    SELECT 'credential', credential_pda, slot FROM credentials_raw
    UNION ALL SELECT 'credential', credential_pda, slot FROM schemas_raw
    UNION ALL SELECT 'credential', credential_pda, slot FROM attestations_raw
    UNION ALL SELECT 'credential', credential_pda, slot FROM tokenization_raw
    UNION ALL SELECT 'schema', schema_pda, slot FROM schemas_raw
    UNION ALL SELECT 'schema', schema_pda, slot FROM attestations_raw
    UNION ALL SELECT 'schema', schema_pda, slot FROM tokenization_raw
    UNION ALL SELECT 'attestation', attestation_pda, slot FROM attestations_raw
),
creations(kind, address) AS (
    SELECT 'credential', credential_pda FROM credentials_raw
    WHERE instruction_type = 'createCredential'
    UNION ALL
    SELECT 'schema', schema_pda FROM schemas_raw
    WHERE instruction_type IN ('createSchema', 'changeSchemaVersion')
    UNION ALL
    SELECT 'attestation', attestation_pda FROM attestations_raw
    WHERE instruction_type IN ('createAttestation', 'createTokenizedAttestation')
)
SELECT kind, address, count(*) AS referring_rows, min(slot) AS first_slot, max(slot) AS last_slot
FROM mentions
ANTI JOIN creations USING (kind, address)
WHERE address <> ''
GROUP BY ALL
