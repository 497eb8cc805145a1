-- The latest business date strictly before $today.
SELECT business_date FROM (
    SELECT max(business_date) AS business_date FROM business_calendar WHERE business_date < $today
) WHERE business_date IS NOT NULL
