WITH messages AS (
    SELECT *, payload IS NULL OR image IS NOT NULL AS sound FROM {{topic_messages}}
), last_sound AS (
    SELECT source_table, msg_key, max(seq) AS last_sound_seq FROM messages WHERE sound GROUP BY ALL
)
SELECT source_table, seq, msg_key, if(doc IS NULL, 'not_an_object', 'no_row_image') AS reason, last_sound_seq,
    CASE WHEN msg_key IS NULL THEN 'no_key' WHEN last_sound_seq > seq THEN 'superseded' ELSE 'stale' END AS verdict
FROM messages
LEFT JOIN last_sound USING (source_table, msg_key)
WHERE NOT sound
