SELECT recipient, count(*) AS approx_tokens, (sum(count(*)) OVER ())::BIGINT AS total_tokens
FROM attestations_raw
WHERE instruction_type = 'createTokenizedAttestation' AND recipient <> ''
GROUP BY recipient
QUALIFY approx_tokens * 200 >= total_tokens
