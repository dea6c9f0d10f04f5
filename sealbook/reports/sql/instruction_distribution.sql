WITH ledger AS (
    SELECT instruction_type FROM credentials_raw
    UNION ALL SELECT instruction_type FROM schemas_raw
    UNION ALL SELECT instruction_type FROM attestations_raw
    UNION ALL SELECT instruction_type FROM tokenization_raw
    UNION ALL SELECT instruction_type FROM events_raw
)
SELECT instruction_type, count(*) AS count,
       100 * count(*) / (SELECT count(*) FROM ledger) AS percentage
FROM ledger
GROUP BY instruction_type
