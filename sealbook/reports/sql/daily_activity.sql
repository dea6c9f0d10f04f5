WITH ledger AS (
    SELECT instruction_type, timestamp FROM credentials_raw
    UNION ALL SELECT instruction_type, timestamp FROM schemas_raw
    UNION ALL SELECT instruction_type, timestamp FROM attestations_raw
    UNION ALL SELECT instruction_type, timestamp FROM tokenization_raw
    UNION ALL SELECT instruction_type, timestamp FROM events_raw
)
SELECT (timestamp AT TIME ZONE 'UTC')::DATE AS date,
       count(*) FILTER (instruction_type = 'createCredential') AS credentials_created,
       count(*) FILTER (instruction_type = 'createSchema') AS schemas_created,
       count(*) FILTER (instruction_type = 'createAttestation') AS regular_attestations,
       count(*) FILTER (instruction_type = 'createTokenizedAttestation') AS tokenized_attestations,
       count(*) FILTER (instruction_type = 'tokenizeSchema') AS schemas_tokenized,
       count(*) FILTER (starts_with(instruction_type, 'close')) AS closures,
       count(*) AS total_activity
FROM ledger
GROUP BY ALL
