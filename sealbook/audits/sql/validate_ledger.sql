WITH checks(table_name, rule, slot, fails) AS (
    SELECT 'credentials_raw', 'missing_hash', slot, transaction_hash = '' FROM credentials_raw
    UNION ALL
    SELECT 'schemas_raw', 'missing_hash', slot, transaction_hash = '' FROM schemas_raw
    UNION ALL
    SELECT 'attestations_raw', 'missing_hash', slot, transaction_hash = '' FROM attestations_raw
    UNION ALL
    SELECT 'tokenization_raw', 'missing_hash', slot, transaction_hash = '' FROM tokenization_raw
    UNION ALL
    SELECT 'events_raw', 'missing_hash', slot, transaction_hash = '' FROM events_raw
    UNION ALL
    SELECT 'credentials_raw', 'missing_key', slot, credential_pda = '' FROM credentials_raw
    UNION ALL
    SELECT 'schemas_raw', 'missing_key', slot, schema_pda = '' FROM schemas_raw
    UNION ALL
    SELECT 'attestations_raw', 'missing_key', slot, attestation_pda = '' FROM attestations_raw
    UNION ALL
    SELECT 'tokenization_raw', 'missing_key', slot, schema_pda = '' FROM tokenization_raw
    UNION ALL
    SELECT 'events_raw', 'missing_key', slot, event_authority = '' FROM events_raw
    UNION ALL
    SELECT 'schemas_raw', 'layout_mismatch', slot, strlen(layout_buffer) <> 2 * len(field_names)
    FROM schemas_raw
    WHERE instruction_type IN ('createSchema', 'changeSchemaVersion')
    UNION ALL
    SELECT 'attestations_raw', 'expired_at_issue', slot, expiry <> 0 AND expiry <= epoch(timestamp)
    FROM attestations_raw
    WHERE instruction_type IN ('createAttestation', 'createTokenizedAttestation')
    UNION ALL
    SELECT 'attestations_raw', 'missing_recipient', slot, recipient = ''
    FROM attestations_raw
    WHERE instruction_type = 'createTokenizedAttestation'
),
rules(table_name, rule) AS (
    SELECT name || '_raw', unnest(['missing_hash', 'missing_key'] || own_rules)
    FROM (VALUES ('credentials', []),
                 ('schemas', ['layout_mismatch']),
                 ('attestations', ['expired_at_issue', 'missing_recipient']),
                 ('tokenization', []),
                 ('events', [])) AS ledger(name, own_rules)
)
SELECT table_name, rule, count(fails) AS checked_rows, count(*) FILTER (fails) AS failing_rows,
       max(slot) FILTER (fails) AS latest_failing_slot
FROM rules
LEFT JOIN checks USING (table_name, rule)
GROUP BY ALL
