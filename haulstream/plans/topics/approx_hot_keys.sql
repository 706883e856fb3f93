-- uses: all_messages
SELECT topic, msg_key, count(*) AS row_estimate,
       CAST(sum(row_estimate) OVER (PARTITION BY topic) AS BIGINT) AS topic_rows
FROM all_messages
WHERE msg_key IS NOT NULL
GROUP BY topic, msg_key
QUALIFY row_estimate * 100 >= topic_rows
