WITH hourly AS (
    SELECT to_timestamp(floor(epoch(timestamp) / 3600) * 3600) AS hour, schema_pda,
           count(*) AS total_issued, count(*) FILTER (is_tokenized = 1) AS tokenized_count
    FROM attestations_raw
    WHERE instruction_type IN ('createAttestation', 'createTokenizedAttestation')
    GROUP BY ALL
)
SELECT (hour AT TIME ZONE 'UTC')::DATE AS date, schema_pda,
       sum(total_issued)::BIGINT AS total_issued, sum(tokenized_count)::BIGINT AS tokenized_count,
       count(*) AS active_hours, max(total_issued) AS peak_hour_issued
FROM hourly
GROUP BY ALL
