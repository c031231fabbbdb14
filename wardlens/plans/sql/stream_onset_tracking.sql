-- uses: stream_feed_upsert
SELECT patient_id, count(*) AS n_hours, max(iculos) AS stay_hours, max(sepsislabel) AS outcome,
    min(iculos) FILTER (sepsislabel = 1) AS onset_iculos
FROM stream_feed_upsert
GROUP BY ALL
