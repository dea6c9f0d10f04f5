WITH issues AS (
    SELECT DISTINCT * FROM attestations_raw
    WHERE instruction_type IN ('createAttestation', 'createTokenizedAttestation')
),
statuses AS (
    SELECT schema_pda, slot, is_paused
    FROM schemas_raw s
    WHERE instruction_type = 'changeSchemaStatus' AND schema_pda <> ''
    QUALIFY row_number() OVER (PARTITION BY schema_pda, slot ORDER BY s DESC) = 1
),
pauses AS (
    SELECT *, (SELECT min(later.slot)
               FROM statuses later
               WHERE later.schema_pda = p.schema_pda
                 AND later.slot > p.slot
                 AND later.is_paused <> 1)
           AS resumed_slot
    FROM statuses p
    WHERE is_paused = 1
),
periods AS (SELECT schema_pda, min(slot) AS paused_slot, resumed_slot FROM pauses GROUP BY ALL)
SELECT *, (SELECT count(*)
           FROM issues i
           WHERE i.schema_pda = p.schema_pda
             AND i.slot > p.paused_slot
             AND (p.resumed_slot IS NULL OR i.slot < p.resumed_slot)) AS issues
FROM periods p
