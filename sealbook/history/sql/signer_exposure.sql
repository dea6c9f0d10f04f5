WITH still_open AS (
    SELECT * FROM attestations_raw a
    WHERE attestation_pda <> ''
      AND instruction_type IN ('createAttestation', 'createTokenizedAttestation',
                               'closeAttestation', 'closeTokenizedAttestation')
    QUALIFY instruction_type LIKE 'create%' AND row_number() OVER (
        PARTITION BY attestation_pda
        ORDER BY slot DESC, instruction_type LIKE 'close%' DESC, a DESC) = 1
),
lists AS (
    SELECT credential_pda, signers
    FROM credentials_raw c
    WHERE credential_pda <> ''
    QUALIFY row_number() OVER (
        PARTITION BY credential_pda
        ORDER BY slot DESC, instruction_type = 'createCredential', c DESC) = 1
),
uses(signer, is_listing, is_unlisted) AS (
    SELECT unnest(list_distinct(signers)), true, false FROM lists
    UNION ALL
    SELECT authority, false, list_contains(signers, authority) IS NOT TRUE
    FROM still_open
    LEFT JOIN lists USING (credential_pda)
)
SELECT signer,
       count(*) FILTER (is_listing) AS credentials,
       count(*) FILTER (NOT is_listing) AS open_attestations,
       count(*) FILTER (is_unlisted) AS unlisted_attestations
FROM uses
WHERE signer <> ''
GROUP BY signer
