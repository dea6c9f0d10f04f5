WITH ledger AS (
    SELECT slot FROM credentials_raw
    UNION ALL SELECT slot FROM schemas_raw
    UNION ALL SELECT slot FROM attestations_raw
    UNION ALL SELECT slot FROM tokenization_raw
    UNION ALL SELECT slot FROM events_raw
),
neighbours AS (
    SELECT lag(slot) OVER (ORDER BY slot) AS after_slot, slot AS before_slot FROM ledger
)
SELECT *, before_slot - after_slot - 1 AS missing_slots,
       (SELECT count(DISTINCT slot)
        FROM chain_blocks
        WHERE slot > after_slot AND slot < before_slot)
           AS waiting_blocks
FROM neighbours
WHERE before_slot - after_slot > 9000
