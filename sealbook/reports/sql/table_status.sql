WITH ledger AS (
    SELECT 'credentials' AS table_name, slot, timestamp FROM credentials_raw
    UNION ALL SELECT 'schemas' AS table_name, slot, timestamp FROM schemas_raw
    UNION ALL SELECT 'attestations' AS table_name, slot, timestamp FROM attestations_raw
    UNION ALL SELECT 'tokenization' AS table_name, slot, timestamp FROM tokenization_raw
    UNION ALL SELECT 'events' AS table_name, slot, timestamp FROM events_raw
)
SELECT table_name, max(slot) AS latest_slot, max(timestamp) AS latest_timestamp,
       count(*) AS total_records
FROM ledger
GROUP BY ALL
