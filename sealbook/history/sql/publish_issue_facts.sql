WITH issues AS (
    SELECT DISTINCT * FROM attestations_raw
    WHERE instruction_type IN ('createAttestation', 'createTokenizedAttestation')
),
placed AS (
    SELECT *,
           (SELECT max(c) FROM credentials_raw c
            WHERE c.instruction_type = 'createCredential'
              AND c.credential_pda = nullif(i.credential_pda, '') AND c.slot <= i.slot) AS credential,
           (SELECT max(s) FROM schemas_raw s
            WHERE s.instruction_type IN ('createSchema', 'changeSchemaVersion')
              AND s.schema_pda = nullif(i.schema_pda, '') AND s.slot <= i.slot) AS definition,
           (SELECT max({'slot': s.slot, 'later': s.instruction_type LIKE '%Description', 'row': s})
            FROM schemas_raw s
            WHERE s.instruction_type IN
                  ('createSchema', 'changeSchemaVersion', 'changeSchemaDescription')
              AND s.schema_pda = nullif(i.schema_pda, '') AND s.slot <= i.slot) AS described,
           (SELECT max(t) FROM tokenization_raw t
            WHERE t.schema_pda = nullif(i.schema_pda, '') AND t.slot <= i.slot) AS token_group
    FROM issues i
)
SELECT timestamp::DATE AS issue_date, slot, attestation_pda, credential_pda, schema_pda, authority,
       recipient, claim_data, expiry, is_tokenized,
       credential.name AS credential_name, credential.authority AS credential_owner,
       definition.name AS schema_name, definition.field_names,
       described.row.description AS schema_description,
       token_group.mint_pda AS group_mint, token_group.max_size AS group_max_size
FROM placed
