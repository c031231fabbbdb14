-- uses: value_columns
SELECT column_name AS feature
FROM value_columns
WHERE column_name NOT IN ('sbp', 'dbp', 'map_mmhg', 'sepsislabel')
