WITH closes AS (
    SELECT slot, transaction_hash, count(DISTINCT nullif(attestation_pda, '')) AS addresses
    FROM attestations_raw
    WHERE instruction_type IN ('closeAttestation', 'closeTokenizedAttestation')
    GROUP BY ALL
),
emitted AS (SELECT slot, transaction_hash, count(*) AS events FROM events_raw GROUP BY ALL)
SELECT slot, transaction_hash,
       CASE WHEN addresses IS NULL THEN 'event_only'
            WHEN events IS NULL THEN 'close_only'
            ELSE 'matched' END AS status,
       coalesce(addresses, 0) AS closed_addresses
FROM closes
FULL JOIN emitted USING (slot, transaction_hash)
WHERE transaction_hash <> ''
