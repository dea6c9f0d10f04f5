WITH ledger AS (
    SELECT instruction_type, timestamp FROM credentials_raw
    UNION ALL SELECT instruction_type, timestamp FROM schemas_raw
    UNION ALL SELECT instruction_type, timestamp FROM attestations_raw
    UNION ALL SELECT instruction_type, timestamp FROM tokenization_raw
    UNION ALL SELECT instruction_type, timestamp FROM events_raw
)
SELECT count(*) AS total_instructions,
       count(DISTINCT instruction_type) AS unique_instruction_types,
       coalesce(min(timestamp), to_timestamp(0)) AS earliest_data,
       coalesce(max(timestamp), to_timestamp(0)) AS latest_data
FROM ledger
