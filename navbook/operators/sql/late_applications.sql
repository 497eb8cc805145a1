-- Applications dated before the latest date of any application with a lower id.
SELECT investor_unit_app_id, investor_account_id, business_date, prior_max,
       CAST(date_diff('day', business_date, prior_max) AS INTEGER) AS days_late
FROM (
    SELECT investor_unit_app_id, investor_account_id, business_date,
           max(business_date) OVER (ORDER BY investor_unit_app_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
    FROM unit_applications WHERE business_date IS NOT NULL
) WHERE business_date < prior_max
