WITH ledger AS (
    SELECT instruction_type FROM credentials_raw
    UNION ALL SELECT instruction_type FROM schemas_raw
    UNION ALL SELECT instruction_type FROM attestations_raw
)
SELECT instruction_type, count(*) AS count
FROM ledger
GROUP BY ALL
