SELECT (timestamp AT TIME ZONE 'UTC')::DATE AS closure_date,
       count(*) AS attestations_closed,
       count(*) FILTER (instruction_type = 'closeAttestation') AS regular_closed,
       attestations_closed - regular_closed AS tokenized_closed,
       round_even(100 * tokenized_closed / attestations_closed, 1) AS tokenized_closure_rate
FROM attestations_raw
WHERE instruction_type IN ('closeAttestation', 'closeTokenizedAttestation')
GROUP BY closure_date
