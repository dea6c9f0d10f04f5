WITH issues AS (
    SELECT DISTINCT * FROM attestations_raw
    WHERE instruction_type IN ('createAttestation', 'createTokenizedAttestation')
),
closes AS (
    SELECT DISTINCT * FROM attestations_raw
    WHERE instruction_type IN ('closeAttestation', 'closeTokenizedAttestation')
)
SELECT c.slot, c.transaction_hash, c.attestation_pda, c.timestamp AS closed_at,
       coalesce(i.schema_pda, '') AS schema_pda,
       i.timestamp AS issued_at,
       (epoch(c.timestamp) - epoch(i.timestamp))::BIGINT AS lifetime_seconds,
       i.expiry BETWEEN 1 AND epoch(c.timestamp)::BIGINT AS was_expired
FROM closes c
LEFT JOIN issues i ON i.attestation_pda = nullif(c.attestation_pda, '') AND i.slot <= c.slot
QUALIFY row_number() OVER (PARTITION BY c ORDER BY i DESC) = 1
