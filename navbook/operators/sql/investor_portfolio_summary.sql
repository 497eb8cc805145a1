-- One row per investor: accounts, funds, units held at $end, money invested, redemptions.
SELECT i.investor_details_id, i.portfolio_code,
       CAST((SELECT count(*) FROM accounts a WHERE a.investor_details_id = i.investor_details_id) AS BIGINT) AS accounts,
       CAST((SELECT count(DISTINCT a.portfolio_id) FROM accounts a
             WHERE a.investor_details_id = i.investor_details_id) AS BIGINT) AS funds,
       CAST(coalesce((SELECT sum(CAST(CASE WHEN lower(rtrim(sell_surr_flag)) IN ('sell', 'div') THEN coalesce(no_of_units, 0) WHEN lower(rtrim(sell_surr_flag)) = 'surr' THEN -coalesce(no_of_units, 0) ELSE 0 END AS DECIMAL(18,4))) FROM unit_applications u
                      JOIN accounts a ON a.investor_account_id = u.investor_account_id
                      WHERE a.investor_details_id = i.investor_details_id AND u.business_date <= $end), 0)
            AS DECIMAL(38,4)) AS units_held,
       CAST((SELECT sum(u.total_amount) FROM unit_applications u
             JOIN accounts a ON a.investor_account_id = u.investor_account_id
             WHERE a.investor_details_id = i.investor_details_id
               AND lower(rtrim(u.sell_surr_flag)) <> 'surr') AS DECIMAL(38,2)) AS total_investment,
       CAST((SELECT count(*) FROM unit_applications u
             JOIN accounts a ON a.investor_account_id = u.investor_account_id
             WHERE a.investor_details_id = i.investor_details_id
               AND lower(rtrim(u.sell_surr_flag)) = 'surr') AS BIGINT) AS surr_frequency
FROM investors i
