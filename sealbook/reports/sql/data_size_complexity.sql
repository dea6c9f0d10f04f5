SELECT label AS data_size_category,
       count(*) AS attestation_count,
       avg(strlen(claim_data)) AS avg_size,
       count(*) FILTER (is_tokenized = 1) AS tokenized_count,
       count(DISTINCT schema_pda) AS unique_schemas,
       round_even(100 * tokenized_count / attestation_count, 1) AS tokenization_rate
FROM attestations_raw
-- Claim size classes, each with the least number of bytes that belongs to it.
ASOF JOIN (VALUES (0, 'Small (< 100 chars)'),
                  (100, 'Medium (100-500 chars)'),
                  (500, 'Large (500-1000 chars)'),
                  (1000, 'Very Large (1000+ chars)')) classes(least_size, label)
    ON strlen(claim_data) >= least_size
WHERE instruction_type IN ('createAttestation', 'createTokenizedAttestation')
GROUP BY label
