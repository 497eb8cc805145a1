-- Per account, money invested (flags other than surr) and number of redemptions.
SELECT investor_account_id,
       CAST(sum(CASE WHEN lower(rtrim(sell_surr_flag)) != 'surr' THEN total_amount END) AS DECIMAL(28,2))
           AS total_investment,
       CAST(count(CASE WHEN lower(rtrim(sell_surr_flag)) = 'surr' THEN 1 END) AS BIGINT) AS surr_frequency
FROM unit_applications
WHERE investor_account_id IS NOT NULL
GROUP BY investor_account_id
