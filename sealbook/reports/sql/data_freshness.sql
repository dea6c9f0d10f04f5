WITH ledger AS (
    SELECT 'credentials' AS label, timestamp FROM credentials_raw
    UNION ALL SELECT 'schemas' AS label, timestamp FROM schemas_raw
    UNION ALL SELECT 'attestations' AS label, timestamp FROM attestations_raw
    UNION ALL SELECT 'tokenization' AS label, timestamp FROM tokenization_raw
    UNION ALL SELECT 'events' AS label, timestamp FROM events_raw
),
lags AS (
    SELECT table_name,
           coalesce(max(timestamp), to_timestamp(0)) AS latest_timestamp,
           count(timestamp) AS records_count,
           ((SELECT coalesce(epoch(max(timestamp)), 0) FROM ledger)
            - coalesce(epoch(max(timestamp)), 0))::BIGINT AS seconds_behind
    FROM (VALUES ('Credentials'), ('Schemas'), ('Attestations'), ('Tokenization'), ('Events'))
        AS names(table_name)
    LEFT JOIN ledger ON label = lower(table_name)
    GROUP BY table_name
)
SELECT *, if(seconds_behind <= 60, '🟢 Fresh',
             if(seconds_behind <= 300, '🟡 Slightly Behind', '🔴 Stale')) AS status
FROM lags
