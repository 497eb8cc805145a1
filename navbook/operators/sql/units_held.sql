-- Per account, sell and div units less surr units dated up to $end.
SELECT investor_account_id,
       CAST(sum(CASE WHEN lower(rtrim(sell_surr_flag)) IN ('sell', 'div') THEN coalesce(no_of_units, 0) ELSE 0 END)
          - sum(CASE WHEN lower(rtrim(sell_surr_flag)) = 'surr' THEN coalesce(no_of_units, 0) ELSE 0 END)
            AS DECIMAL(28,4)) AS units_held
FROM unit_applications
WHERE investor_account_id IS NOT NULL AND business_date <= $end
GROUP BY investor_account_id
