SELECT patient_id, CASE WHEN u < 0.2 THEN 'test' WHEN u < 0.28 THEN 'val' ELSE 'train' END AS split,
    patient_id NOT IN (SELECT patient_id FROM icu_hours) AS is_new
FROM (
    SELECT patient_id, ('0x' || md5('42:' || patient_id)[:8])::BIGINT / 2 ** 32 AS u
    FROM (SELECT patient_id FROM icu_hours UNION SELECT patient_id FROM ward_feed)
    WHERE patient_id IS NOT NULL
)
