WITH active AS (
    SELECT DISTINCT authority, date_trunc('month', timestamp::DATE)::DATE AS month
    FROM attestations_raw
    WHERE instruction_type IN ('createAttestation', 'createTokenizedAttestation') AND authority <> ''
),
spans AS (
    SELECT authority, min(month) AS cohort_month,
           unnest(range(datediff('month', min(month), (SELECT max(month) FROM active)) + 1)) AS n
    FROM active
    GROUP BY authority
)
SELECT cohort_month, n::INT AS months_since, count(*) AS cohort_issuers,
       count(month) AS active_issuers, count(month) / count(*) AS retention
FROM spans s
LEFT JOIN active a ON a.authority = s.authority AND datediff('month', cohort_month, month) = n
GROUP BY cohort_month, n
