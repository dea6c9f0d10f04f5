SELECT 'credentials_raw' AS table_name,
       coalesce(sum(copies), 0)::BIGINT AS rows_before, count(*) AS rows_after,
       count(*) FILTER (copies > 1) AS repeated_rows, coalesce(max(copies), 0) AS max_copies
FROM (SELECT *, count(*) AS copies FROM credentials_raw GROUP BY ALL)
UNION ALL
SELECT 'schemas_raw' AS table_name,
       coalesce(sum(copies), 0)::BIGINT AS rows_before, count(*) AS rows_after,
       count(*) FILTER (copies > 1) AS repeated_rows, coalesce(max(copies), 0) AS max_copies
FROM (SELECT *, count(*) AS copies FROM schemas_raw GROUP BY ALL)
UNION ALL
SELECT 'attestations_raw' AS table_name,
       coalesce(sum(copies), 0)::BIGINT AS rows_before, count(*) AS rows_after,
       count(*) FILTER (copies > 1) AS repeated_rows, coalesce(max(copies), 0) AS max_copies
FROM (SELECT *, count(*) AS copies FROM attestations_raw GROUP BY ALL)
UNION ALL
SELECT 'tokenization_raw' AS table_name,
       coalesce(sum(copies), 0)::BIGINT AS rows_before, count(*) AS rows_after,
       count(*) FILTER (copies > 1) AS repeated_rows, coalesce(max(copies), 0) AS max_copies
FROM (SELECT *, count(*) AS copies FROM tokenization_raw GROUP BY ALL)
UNION ALL
SELECT 'events_raw' AS table_name,
       coalesce(sum(copies), 0)::BIGINT AS rows_before, count(*) AS rows_after,
       count(*) FILTER (copies > 1) AS repeated_rows, coalesce(max(copies), 0) AS max_copies
FROM (SELECT *, count(*) AS copies FROM events_raw GROUP BY ALL)
