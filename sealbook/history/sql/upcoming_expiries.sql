WITH still_open AS (
    SELECT * FROM attestations_raw a
    WHERE attestation_pda <> ''
      AND instruction_type IN ('createAttestation', 'createTokenizedAttestation',
                               'closeAttestation', 'closeTokenizedAttestation')
    QUALIFY instruction_type LIKE 'create%' AND row_number() OVER (
        PARTITION BY attestation_pda
        ORDER BY slot DESC, instruction_type LIKE 'close%' DESC, a DESC) = 1
),
as_of AS (SELECT epoch(max(timestamp))::BIGINT FROM attestations_raw)
SELECT DATE '1970-01-01' + (expiry // 86400)::INT AS expiry_date, schema_pda,
       count(*) AS expiring,
       count(*) FILTER (is_tokenized = 1) AS tokenized,
       count(DISTINCT nullif(authority, '')) AS issuers
FROM still_open
WHERE expiry > (FROM as_of) AND expiry <= (FROM as_of) + 30 * 86400
GROUP BY ALL
