SELECT DISTINCT * FROM attestations_raw
