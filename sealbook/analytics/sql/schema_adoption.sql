WITH issues AS (
    SELECT DISTINCT * FROM attestations_raw
    WHERE instruction_type IN ('createAttestation', 'createTokenizedAttestation')
),
defined AS (
    SELECT schema_pda, min(timestamp) AS defined_at
    FROM schemas_raw
    WHERE instruction_type IN ('createSchema', 'changeSchemaVersion') AND schema_pda <> ''
    GROUP BY schema_pda
)
SELECT schema_pda, defined_at,
       count(slot) AS issues,
       count(DISTINCT nullif(authority, '')) AS issuers,
       count(DISTINCT (timestamp AT TIME ZONE 'UTC')::DATE) AS active_days,
       min(timestamp) AS first_issued,
       (epoch(first_issued) - epoch(defined_at))::BIGINT AS seconds_to_first_issue
FROM defined
LEFT JOIN issues USING (schema_pda)
GROUP BY schema_pda, defined_at
