-- Raw spellings of the code columns with normalised value and count.
SELECT 'unit_applications' AS table_name, 'sell_surr_flag' AS column_name, sell_surr_flag AS raw_value,
       lower(rtrim(sell_surr_flag)) AS normalised_value, CAST(count(*) AS BIGINT) AS rows, coalesce(lower(rtrim(sell_surr_flag)) IN ('sell', 'div', 'surr'), false) AS known
FROM unit_applications GROUP BY sell_surr_flag
UNION ALL
SELECT 'unit_applications' AS table_name, 'msg_status' AS column_name, msg_status AS raw_value,
       lower(rtrim(msg_status)) AS normalised_value, CAST(count(*) AS BIGINT) AS rows, coalesce(lower(rtrim(msg_status)) IN ('approved'), false) AS known
FROM unit_applications GROUP BY msg_status
UNION ALL
SELECT 'unit_applications' AS table_name, 'honor_dishonor_cancel' AS column_name, honor_dishonor_cancel AS raw_value,
       lower(rtrim(honor_dishonor_cancel)) AS normalised_value, CAST(count(*) AS BIGINT) AS rows, coalesce(lower(rtrim(honor_dishonor_cancel)) IN ('h'), false) AS known
FROM unit_applications GROUP BY honor_dishonor_cancel
UNION ALL
SELECT 'investors' AS table_name, 'msg_status' AS column_name, msg_status AS raw_value,
       lower(rtrim(msg_status)) AS normalised_value, CAST(count(*) AS BIGINT) AS rows, coalesce(lower(rtrim(msg_status)) IN ('approved'), false) AS known
FROM investors GROUP BY msg_status
UNION ALL
SELECT 'investors' AS table_name, 'gender' AS column_name, gender AS raw_value,
       lower(rtrim(gender)) AS normalised_value, CAST(count(*) AS BIGINT) AS rows, false AS known
FROM investors GROUP BY gender
