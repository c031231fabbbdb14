-- arg_max skips the rows whose value is null.
-- uses: messages
SELECT patient_id, arg_max(message_id, place) AS last_message_id,
    arg_max(COLUMNS(* EXCLUDE (message_id, patient_id, charted_at, sent_at, place, sbp, dbp,
        map_mmhg, sepsislabel)), place)
FROM (SELECT *, row_number() OVER (ORDER BY charted_at, sent_at, message_id) AS place FROM messages)
WHERE patient_id IS NOT NULL AND charted_at IS NOT NULL
GROUP BY patient_id
