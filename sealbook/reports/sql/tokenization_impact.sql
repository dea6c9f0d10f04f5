SELECT schema_pda, name AS schema_name, max_size AS token_max_size,
       count(*) AS tokenized_attestations_created,
       count(DISTINCT coalesce(recipient, '')) AS unique_token_recipients,
       count(DISTINCT coalesce(attestation_mint, '')) AS unique_token_mints,
       t.timestamp AS tokenization_date,
       (coalesce(max((a.timestamp AT TIME ZONE 'UTC')::DATE), DATE '1970-01-01')
        - (t.timestamp AT TIME ZONE 'UTC')::DATE)::INT AS days_of_activity
FROM tokenization_raw t
JOIN (FROM schemas_raw WHERE instruction_type = 'createSchema') USING (schema_pda)
LEFT JOIN (FROM attestations_raw WHERE is_tokenized = 1) a USING (schema_pda)
GROUP BY schema_pda, name, max_size, t.timestamp
