-- First of the month to the last business date before $today.
SELECT CAST(date_trunc('month', business_date) AS DATE) AS period_start, business_date AS period_end
FROM (SELECT max(business_date) AS business_date FROM business_calendar WHERE business_date < $today)
WHERE business_date IS NOT NULL
