SELECT to_timestamp(floor(epoch(timestamp) / 3600) * 3600) AS hour, schema_pda,
       count(*) AS total_issued, count(*) FILTER (is_tokenized = 1) AS tokenized_count
FROM attestations_raw
WHERE instruction_type IN ('createAttestation', 'createTokenizedAttestation')
GROUP BY ALL
