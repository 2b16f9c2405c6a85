SELECT source_table, seq, partition_id, msg_offset, if(doc IS NULL, 'not_an_object', 'no_row_image') AS reason, payload
FROM {{topic_messages}}
WHERE payload IS NOT NULL AND image IS NULL
