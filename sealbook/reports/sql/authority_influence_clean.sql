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
           count(DISTINCT nullif(credential_pda, '')) AS credentials_controlled,
           count(DISTINCT nullif(schema_pda, '')) AS schemas_managed,
           count(DISTINCT nullif(attestation_pda, '')) AS attestations_issued
    FROM pooled
    GROUP BY authority
)
SELECT *,
       round_even(credentials_controlled * ln(schemas_managed + 1) * ln(attestations_issued + 1), 2)
           AS influence_score,
       rank() OVER (ORDER BY influence_score DESC) AS influence_rank
FROM footprints
WHERE authority <> ''
