SELECT * FROM attestations_raw
