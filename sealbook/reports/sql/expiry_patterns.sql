WITH as_of AS (SELECT epoch(max(timestamp))::BIGINT FROM attestations_raw)
SELECT name AS schema_name,
       count(*) AS total_attestations,
       count(*) FILTER (expiry = 0) AS never_expires,
       count(*) FILTER (expiry > greatest(0, (FROM as_of))) AS currently_valid,
       count(*) FILTER (expiry BETWEEN 1 AND (FROM as_of)) AS expired,
       avg((expiry - epoch(a.timestamp)) / 86400) FILTER (expiry > 0) AS avg_validity_days,
       min((expiry - epoch(a.timestamp)) / 86400) FILTER (expiry > 0) AS min_validity_days,
       max((expiry - epoch(a.timestamp)) / 86400) FILTER (expiry > 0) AS max_validity_days
FROM attestations_raw a
JOIN schemas_raw s USING (schema_pda)
WHERE s.instruction_type = 'createSchema'
  AND a.instruction_type IN ('createAttestation', 'createTokenizedAttestation')
GROUP BY schema_pda, schema_name
