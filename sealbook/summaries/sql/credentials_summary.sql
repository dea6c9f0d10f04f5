SELECT to_timestamp(floor(epoch(timestamp) / 3600) * 3600) AS hour, authority,
       count(*) AS total_credentials
FROM credentials_raw
WHERE instruction_type = 'createCredential'
GROUP BY ALL
