-- Investors with missing or malformed contact details.
SELECT CAST(count(*) AS BIGINT) AS investors,
       CAST(count(*) FILTER (WHERE mobile IS NULL OR trim(mobile) = '') AS BIGINT) AS missing_mobile,
       CAST(count(*) FILTER (WHERE email IS NULL OR trim(email) = '') AS BIGINT) AS missing_email,
       CAST(count(*) FILTER (WHERE NOT (email IS NULL OR trim(email) = '')
                              AND NOT regexp_full_match(trim(email), '[^@]+@[^@]*\.[^@]*')) AS BIGINT) AS malformed_email,
       CAST(count(*) FILTER (WHERE (mobile IS NULL OR trim(mobile) = '')
                              AND (email IS NULL OR trim(email) = '')) AS BIGINT) AS both_missing
FROM investors
