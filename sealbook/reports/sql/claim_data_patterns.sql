SELECT name AS schema_name,
       count(*) AS json_attestations,
       count(*) FILTER (contains(claim_data, '"address"')) AS contains_address,
       count(*) FILTER (contains(claim_data, '"name"')) AS contains_name,
       count(*) FILTER (contains(claim_data, '"date"')) AS contains_date,
       count(*) FILTER (contains(claim_data, '"id"')) AS contains_id,
       count(*) FILTER (contains(claim_data, '"company"')) AS contains_company,
       count(*) FILTER (contains(claim_data, '"verification"')) AS contains_verification,
       max(claim_data)[:300] AS sample_json_data
FROM attestations_raw a
JOIN schemas_raw s USING (schema_pda)
WHERE s.instruction_type = 'createSchema'
  AND a.instruction_type IN ('createAttestation', 'createTokenizedAttestation')
  AND starts_with(claim_data, '{')
GROUP BY schema_pda, schema_name
