-- uses: messages
SELECT patient_id, * EXCLUDE (patient_id, charted_at, sent_at)
FROM messages
WHERE patient_id IS NOT NULL AND iculos IS NOT NULL
QUALIFY row_number()
    OVER (PARTITION BY patient_id, iculos ORDER BY sent_at DESC, message_id DESC) = 1
