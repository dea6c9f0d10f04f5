SELECT authority, count(*) AS total_credentials, count(DISTINCT name) AS unique_credential_names,
       min(timestamp) AS first_created, max(timestamp) AS last_created
FROM credentials_raw
WHERE instruction_type = 'createCredential'
GROUP BY ALL
ORDER BY total_credentials DESC, authority
LIMIT 10
