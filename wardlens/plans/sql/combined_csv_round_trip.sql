SELECT * FROM icu_hours
