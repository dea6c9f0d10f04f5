WITH history AS (SELECT DISTINCT * FROM credentials_raw WHERE credential_pda <> '')
SELECT slot, timestamp, instruction_type, transaction_hash, credential_pda, authority,
       coalesce(last_value(if(instruction_type = 'createCredential', name, NULL) IGNORE NULLS)
                OVER so_far, '') AS name,
       signers,
       coalesce(lag(signers) OVER so_far, []) AS previous_signers
FROM history
WINDOW so_far AS (
    PARTITION BY credential_pda ORDER BY slot, instruction_type <> 'createCredential', history)
