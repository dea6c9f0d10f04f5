WITH issues AS (
    SELECT DISTINCT * FROM attestations_raw
    WHERE instruction_type IN ('createAttestation', 'createTokenizedAttestation')
),
audited AS (
    SELECT i.credential_pda, i.authority, i.slot,
           CASE WHEN c.slot IS NULL THEN 'no_credential'
                WHEN NOT list_contains(c.signers, i.authority) THEN 'not_a_signer' END AS reason
    FROM issues i
    LEFT JOIN credentials_raw c
        ON c.credential_pda = nullif(i.credential_pda, '') AND c.slot <= i.slot
    QUALIFY row_number() OVER (
        PARTITION BY i ORDER BY c.slot DESC, c.instruction_type = 'createCredential', c DESC) = 1
)
SELECT credential_pda, authority, reason,
       count(*) AS issues, min(slot) AS first_slot, max(slot) AS last_slot
FROM audited
WHERE reason IS NOT NULL
GROUP BY ALL
