WITH history AS (
    SELECT DISTINCT * FROM attestations_raw
    WHERE attestation_pda <> ''
      AND (instruction_type IN ('createAttestation', 'createTokenizedAttestation')
           OR instruction_type IN ('closeAttestation', 'closeTokenizedAttestation'))
),
tokens AS (
    SELECT *, row_number() OVER (
        PARTITION BY attestation_pda
        ORDER BY slot DESC, instruction_type LIKE 'close%' DESC, history DESC) = 1 AS is_live
    FROM history
    QUALIFY instruction_type = 'createTokenizedAttestation'
)
SELECT recipient,
       count(*) AS tokens_received,
       count(*) FILTER (is_live) AS tokens_held,
       count(DISTINCT nullif(credential_pda, '')) AS credentials,
       coalesce(list_sort(list(DISTINCT token_symbol) FILTER (is_live AND token_symbol <> '')), [])
           AS held_symbols,
       min(timestamp) AS first_received,
       max(timestamp) AS last_received
FROM tokens
WHERE recipient <> ''
GROUP BY recipient
