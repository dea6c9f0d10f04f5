WITH history AS (
    SELECT *, row_number() OVER (ORDER BY slot, instruction_type <> 'createCredential', c) AS place
    FROM credentials_raw c
    WHERE credential_pda <> ''
)
SELECT credential_pda,
       arg_max(authority, place) AS authority,
       arg_max(name, place) FILTER (instruction_type = 'createCredential') AS name,
       arg_max(signers, place) AS signers,
       arg_max(timestamp, place) FILTER (instruction_type = 'createCredential') AS created_at,
       max(slot) AS updated_slot
FROM history
GROUP BY credential_pda
