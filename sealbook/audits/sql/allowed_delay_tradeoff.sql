WITH issues AS (
    SELECT delivery, epoch(timestamp) AS seconds FROM attestation_feed
    WHERE instruction_type IN ('createAttestation', 'createTokenizedAttestation')
),
arrivals AS (
    SELECT (SELECT max(seconds) FROM issues earlier WHERE earlier.delivery < i.delivery)
           - (floor(seconds / 3600) + 1) * 3600 AS overdue
    FROM issues i
)
SELECT allowed_delay,
       (SELECT count(*) FROM arrivals WHERE overdue >= allowed_delay) AS late_issues,
       (SELECT avg(coalesce(overdue >= allowed_delay, false)::INT) FROM arrivals) AS late_share
FROM unnest([0, 900, 3600, 7200, 21600, 86400, 604800, 2592000]) delays(allowed_delay)
