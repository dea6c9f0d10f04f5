WITH RECURSIVE stages(stage, instruction_type) AS (
    VALUES (1, 'createCredential'), (2, 'createSchema'), (3, 'tokenizeSchema'),
           (4, 'createTokenizedAttestation')
),
steps AS (
    SELECT stage, credential_pda, epoch(timestamp) AS seconds
    FROM (
        FROM credentials_raw UNION ALL BY NAME FROM schemas_raw
        UNION ALL BY NAME FROM tokenization_raw UNION ALL BY NAME FROM attestations_raw
    )
    JOIN stages USING (instruction_type)
    WHERE credential_pda <> ''
),
reached(stage, credential_pda, seconds, wait) AS (
    SELECT 1, credential_pda, min(seconds), NULL::DOUBLE FROM steps WHERE stage = 1 GROUP BY ALL
    UNION ALL
    SELECT s.stage, s.credential_pda, min(s.seconds), min(s.seconds - r.seconds)
    FROM reached r
    JOIN steps s
      ON s.credential_pda = r.credential_pda AND s.stage = r.stage + 1 AND s.seconds >= r.seconds
    GROUP BY ALL
)
SELECT stage, instruction_type, count(credential_pda) AS credentials,
       credentials / nullif(lag(credentials) OVER (ORDER BY stage), 0) AS conversion,
       median(wait) AS median_wait_seconds
FROM stages
LEFT JOIN reached USING (stage)
GROUP BY stage, instruction_type
