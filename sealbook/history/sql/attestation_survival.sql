WITH first_issues AS (
    SELECT attestation_pda, timestamp AS issued_at, is_tokenized
    FROM attestations_raw
    WHERE instruction_type IN ('createAttestation', 'createTokenizedAttestation')
      AND attestation_pda <> ''
    QUALIFY row_number() OVER (PARTITION BY attestation_pda ORDER BY timestamp, is_tokenized) = 1
),
lives AS (
    SELECT *, (SELECT min(timestamp)
               FROM attestations_raw c
               WHERE c.attestation_pda = i.attestation_pda
                 AND c.instruction_type IN ('closeAttestation', 'closeTokenizedAttestation')
                 AND c.timestamp >= i.issued_at) AS closed_at
    FROM first_issues i
),
aged AS (
    SELECT *, floor((epoch(coalesce(closed_at, (SELECT max(timestamp) FROM attestations_raw)))
                     - epoch(issued_at)) / 86400)::INT AS age_days
    FROM lives
),
steps AS (
    SELECT is_tokenized, age_days,
           (SELECT count(*) FROM aged older
            WHERE older.is_tokenized = a.is_tokenized AND older.age_days >= a.age_days) AS at_risk,
           count(*) AS closed
    FROM aged a
    WHERE closed_at IS NOT NULL
    GROUP BY is_tokenized, age_days
)
SELECT *,
       product(1 - closed / at_risk) OVER (PARTITION BY is_tokenized ORDER BY age_days) AS survival
FROM steps
