SELECT (timestamp AT TIME ZONE 'UTC')::DATE AS date,
       count(*) FILTER (instruction_type = 'createAttestation') AS regular_attestations,
       count(*) FILTER (instruction_type = 'createTokenizedAttestation') AS tokenized_attestations,
       count(*) FILTER (starts_with(instruction_type, 'close')) AS closed_attestations,
       count(*) AS total_attestation_instructions
FROM attestations_raw
WHERE epoch(timestamp) >= (SELECT epoch(max(timestamp)) - 30 * 86400 FROM attestations_raw)
GROUP BY ALL
ORDER BY date DESC
LIMIT 10
