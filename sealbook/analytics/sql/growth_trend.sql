WITH issues AS (
    SELECT DISTINCT * FROM attestations_raw
    WHERE instruction_type IN ('createAttestation', 'createTokenizedAttestation')
),
dated AS (
    SELECT slot, nullif(authority, '') AS issuer, (timestamp AT TIME ZONE 'UTC')::DATE AS date,
           date = min(date) OVER (PARTITION BY authority) AS is_first_day
    FROM issues
),
calendar AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM dated
)
SELECT date,
       count(slot) AS issues,
       (sum(count(slot)) OVER (ORDER BY date))::BIGINT AS cumulative_issues,
       avg(count(slot)) OVER (ORDER BY date ROWS 6 PRECEDING) AS avg_issues_7d,
       count(DISTINCT issuer) AS active_issuers,
       count(DISTINCT issuer) FILTER (is_first_day) AS new_issuers
FROM calendar
LEFT JOIN dated USING (date)
GROUP BY date
