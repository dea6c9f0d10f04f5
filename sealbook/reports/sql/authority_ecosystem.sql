WITH pooled AS (
    FROM credentials_raw WHERE instruction_type = 'createCredential'
    UNION ALL BY NAME
    FROM schemas_raw WHERE instruction_type = 'createSchema'
    UNION ALL BY NAME
    FROM attestations_raw
    WHERE instruction_type IN ('createAttestation', 'createTokenizedAttestation')
),
footprints AS (
    SELECT authority,
           count(DISTINCT coalesce(credential_pda, '')) AS credentials_controlled,
           count(DISTINCT coalesce(schema_pda, '')) AS schemas_managed,
           count(DISTINCT coalesce(attestation_pda, '')) AS attestations_issued
    FROM pooled
    GROUP BY authority
)
SELECT authority, credentials_controlled AS credentials, schemas_managed AS schemas,
       attestations_issued AS attestations
FROM footprints
ORDER BY attestations DESC, authority
LIMIT 10
