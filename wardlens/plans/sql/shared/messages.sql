-- Each message once, with NaN turned into null. NaN is found by its text, because DuckDB can fold
-- isnan away on the strength of Parquet statistics, which leave NaN out.
SELECT DISTINCT message_id, patient_id, charted_at, sent_at,
    if(
        COLUMNS(* EXCLUDE (message_id, patient_id, charted_at, sent_at))::VARCHAR LIKE '%nan',
        NULL,
        COLUMNS(* EXCLUDE (message_id, patient_id, charted_at, sent_at))
    )
FROM ward_feed
