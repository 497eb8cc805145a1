-- Approved purchase and redemption money and net flow per fund and month.
SELECT a.portfolio_id, CAST(date_trunc('month', ua.business_date) AS DATE) AS month,
       CAST(coalesce(sum(CASE WHEN lower(rtrim(ua.sell_surr_flag)) = 'sell' AND lower(rtrim(ua.msg_status)) = 'approved'
                               AND lower(rtrim(ua.honor_dishonor_cancel)) = 'h' THEN ua.total_amount END), 0)
            AS DECIMAL(28,2)) AS sell_amount,
       CAST(coalesce(sum(CASE WHEN lower(rtrim(ua.sell_surr_flag)) = 'surr' AND lower(rtrim(ua.msg_status)) = 'approved'
                               THEN ua.total_amount END), 0) AS DECIMAL(28,2)) AS surrender_amount,
       CAST(coalesce(sum(CASE WHEN lower(rtrim(ua.sell_surr_flag)) = 'sell' AND lower(rtrim(ua.msg_status)) = 'approved'
                               AND lower(rtrim(ua.honor_dishonor_cancel)) = 'h' THEN ua.total_amount END), 0)
          - coalesce(sum(CASE WHEN lower(rtrim(ua.sell_surr_flag)) = 'surr' AND lower(rtrim(ua.msg_status)) = 'approved'
                               THEN ua.total_amount END), 0) AS DECIMAL(29,2)) AS net_flow
FROM unit_applications ua JOIN accounts a ON a.investor_account_id = ua.investor_account_id
WHERE ua.business_date IS NOT NULL
GROUP BY 1, 2
