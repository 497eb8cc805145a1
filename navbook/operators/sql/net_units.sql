-- Per account, all-time sell units less surr units.
SELECT investor_account_id,
       CAST(sum(CASE WHEN lower(rtrim(sell_surr_flag)) = 'sell' THEN coalesce(no_of_units, 0) ELSE 0 END)
          - sum(CASE WHEN lower(rtrim(sell_surr_flag)) = 'surr' THEN coalesce(no_of_units, 0) ELSE 0 END)
            AS DECIMAL(28,4)) AS net_units,
       CASE WHEN sum(CASE WHEN lower(rtrim(sell_surr_flag)) = 'sell' THEN coalesce(no_of_units, 0) ELSE 0 END)
               - sum(CASE WHEN lower(rtrim(sell_surr_flag)) = 'surr' THEN coalesce(no_of_units, 0) ELSE 0 END) = 0
            THEN 'zero'
            WHEN sum(CASE WHEN lower(rtrim(sell_surr_flag)) = 'sell' THEN coalesce(no_of_units, 0) ELSE 0 END)
               - sum(CASE WHEN lower(rtrim(sell_surr_flag)) = 'surr' THEN coalesce(no_of_units, 0) ELSE 0 END) > 0
            THEN 'positive' ELSE 'negative' END AS status
FROM unit_applications
WHERE investor_account_id IS NOT NULL
GROUP BY investor_account_id
