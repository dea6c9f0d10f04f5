WITH issues AS (
    SELECT DISTINCT * FROM attestations_raw
    WHERE instruction_type IN ('createAttestation', 'createTokenizedAttestation')
),
points AS (
    SELECT max(len(field_names)) AS x,
           ln(1 + (SELECT count(*) FROM issues i WHERE i.schema_pda = s.schema_pda)) AS y
    FROM schemas_raw s
    WHERE instruction_type = 'createSchema' AND schema_pda <> ''
    GROUP BY schema_pda
)
SELECT count(*) AS schemas,
       if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS slope,
       if(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS intercept,
       if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(y, x), NULL) AS correlation
FROM points
