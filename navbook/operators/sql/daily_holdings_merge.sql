-- Units per account from applications dated up to the last business date on or before $end.
SELECT investor_account_id,
       CAST(sum(CAST(CASE WHEN lower(rtrim(sell_surr_flag)) IN ('sell', 'div') THEN coalesce(no_of_units, 0)
                          WHEN lower(rtrim(sell_surr_flag)) = 'surr' THEN -coalesce(no_of_units, 0) ELSE 0 END
                     AS DECIMAL(18,4))) AS DECIMAL(28,4)) AS units
FROM unit_applications
WHERE investor_account_id IS NOT NULL AND business_date IS NOT NULL
  AND business_date <= (SELECT max(business_date) FROM business_calendar WHERE business_date <= $end)
GROUP BY investor_account_id
