WITH history AS (
    SELECT *, floor(epoch(timestamp) / 86400)::BIGINT AS own_day,
           instruction_type LIKE 'create%' AS is_issue
    FROM attestations_raw
    WHERE attestation_pda <> ''
      AND (instruction_type IN ('createAttestation', 'createTokenizedAttestation')
           OR instruction_type IN ('closeAttestation', 'closeTokenizedAttestation'))
),
known AS (
    SELECT *, unnest(generate_series(own_day, (SELECT max(own_day) FROM history))) AS day
    FROM history
),
states AS (
    FROM known
    QUALIFY row_number() OVER (
        PARTITION BY attestation_pda, day
        ORDER BY timestamp DESC, slot DESC, is_issue, expiry DESC) = 1
)
SELECT DATE '1970-01-01' + day::INT AS date,
       count(*) FILTER (is_issue) AS open_attestations,
       count(*) FILTER (is_issue AND expiry BETWEEN 1 AND (day + 1) * 86400)
           AS expired_attestations,
       open_attestations - expired_attestations AS valid_attestations
FROM states
GROUP BY day
