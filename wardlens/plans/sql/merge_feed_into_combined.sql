-- uses: stream_feed_upsert
WITH changes AS (
    SELECT row_id, message_id, if(row_id IS NULL, 'inserted', 'updated') AS action,
        m.* EXCLUDE (message_id)
    FROM stream_feed_upsert m
    LEFT JOIN (SELECT patient_id, iculos, max(row_id) AS row_id FROM icu_hours GROUP BY ALL)
        USING (patient_id, iculos)
)
SELECT * FROM changes
UNION ALL
SELECT row_id, NULL, 'kept', * EXCLUDE (row_id) FROM icu_hours ANTI JOIN changes USING (row_id)
