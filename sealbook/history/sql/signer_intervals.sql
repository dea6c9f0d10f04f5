WITH lists AS (
    SELECT credential_pda, slot, signers
    FROM credentials_raw c
    WHERE credential_pda <> ''
    QUALIFY row_number() OVER (
        PARTITION BY credential_pda, slot
        ORDER BY instruction_type = 'createCredential', c DESC) = 1
),
listed AS (SELECT credential_pda, slot, unnest(signers) AS signer FROM lists),
ended AS (
    SELECT *, (SELECT min(later.slot)
               FROM lists later
               WHERE later.credential_pda = listed.credential_pda
                 AND later.slot > listed.slot
                 AND NOT list_contains(later.signers, listed.signer)) AS to_slot
    FROM listed
)
SELECT credential_pda, signer, min(slot) AS from_slot, to_slot
FROM ended
GROUP BY ALL
