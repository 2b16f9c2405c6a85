SELECT source_table, msg_key, seq, payload
FROM {{topic_messages}}
WHERE msg_key IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY source_table, msg_key) AND payload IS NOT NULL
