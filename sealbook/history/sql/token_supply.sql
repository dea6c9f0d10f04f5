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
),
limits AS (
    SELECT schema_pda, max_size
    FROM tokenization_raw
    WHERE schema_pda <> ''
    QUALIFY row_number() OVER (PARTITION BY schema_pda ORDER BY slot DESC, max_size DESC) = 1
)
SELECT schema_pda, max_size,
       count(is_live) AS minted,
       count(*) FILTER (is_live) AS live_tokens,
       count(DISTINCT recipient) FILTER (is_live AND recipient <> '') AS holders,
       live_tokens / nullif(max_size, 0) AS fill_ratio,
       live_tokens > max_size AS over_limit
FROM limits
LEFT JOIN tokens USING (schema_pda)
GROUP BY schema_pda, max_size
