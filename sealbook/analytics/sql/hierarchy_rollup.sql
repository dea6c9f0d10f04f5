WITH issues AS (
    SELECT DISTINCT * FROM attestations_raw
    WHERE instruction_type IN ('createAttestation', 'createTokenizedAttestation')
)
SELECT CASE grouping(i.credential_pda, i.schema_pda)
           WHEN 0 THEN 'schema' WHEN 1 THEN 'credential' ELSE 'total' END AS level,
       coalesce(i.credential_pda, '') AS credential_pda,
       coalesce(i.schema_pda, '') AS schema_pda,
       count(*) AS issues,
       count(*) FILTER (is_tokenized = 1) AS tokenized_issues,
       count(DISTINCT nullif(attestation_pda, '')) AS addresses,
       count(DISTINCT nullif(authority, '')) AS issuers,
       count(DISTINCT nullif(recipient, '')) AS recipients
FROM issues i
GROUP BY ROLLUP (i.credential_pda, i.schema_pda)
