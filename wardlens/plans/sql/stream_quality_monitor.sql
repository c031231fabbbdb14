-- uses: messages
SELECT chart_date, column_name AS feature, count(*) AS n_messages, count(*) - count(v) AS n_missing,
    count(*) FILTER (v < lower_bound) AS n_below_lower,
    count(*) FILTER (v > upper_bound) AS n_above_upper
FROM (
    SELECT make_timestamp(epoch_us(charted_at))::DATE AS chart_date,
        COLUMNS(* EXCLUDE (message_id, patient_id, charted_at, sent_at))::DOUBLE
    FROM messages
    WHERE charted_at IS NOT NULL
)
UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (chart_date))))
JOIN feature_catalog USING (column_name)
WHERE lower_bound IS NOT NULL AND upper_bound IS NOT NULL
GROUP BY ALL
