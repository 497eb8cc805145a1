-- Every dated application with signed units and running balance per account.
SELECT investor_account_id,
       CAST(row_number() OVER w AS INTEGER) AS line_no,
       investor_unit_app_id, business_date, lower(rtrim(sell_surr_flag)) AS flag, total_amount,
       signed_units,
       CAST(sum(signed_units) OVER w AS DECIMAL(28,4)) AS running_units
FROM (SELECT *, CAST(CASE WHEN lower(rtrim(sell_surr_flag)) IN ('sell', 'div') THEN coalesce(no_of_units, 0) WHEN lower(rtrim(sell_surr_flag)) = 'surr' THEN -coalesce(no_of_units, 0) ELSE 0 END AS DECIMAL(18,4)) AS signed_units FROM unit_applications
      WHERE investor_account_id IS NOT NULL AND business_date IS NOT NULL)
WINDOW w AS (PARTITION BY investor_account_id ORDER BY business_date, investor_unit_app_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
