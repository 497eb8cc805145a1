-- Approved purchase and redemption money per agent id and month, with the accounts that posted.
WITH f AS (
    SELECT i.agent_id, CAST(date_trunc('month', ua.business_date) AS DATE) AS month,
           count(DISTINCT ua.investor_account_id) AS accounts,
           coalesce(sum(CASE WHEN lower(rtrim(ua.sell_surr_flag)) = 'sell' AND lower(rtrim(ua.msg_status)) = 'approved'
                              AND lower(rtrim(ua.honor_dishonor_cancel)) = 'h' THEN ua.total_amount END), 0) AS sell_amount,
           coalesce(sum(CASE WHEN lower(rtrim(ua.sell_surr_flag)) = 'surr' AND lower(rtrim(ua.msg_status)) = 'approved'
                              THEN ua.total_amount END), 0) AS surrender_amount
    FROM unit_applications ua
    JOIN accounts a ON a.investor_account_id = ua.investor_account_id
    JOIN investors i ON i.investor_details_id = a.investor_details_id
    WHERE ua.business_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT f.agent_id, s.user_name, f.month, CAST(f.accounts AS BIGINT) AS accounts,
       CAST(f.sell_amount AS DECIMAL(28,2)) AS sell_amount,
       CAST(f.surrender_amount AS DECIMAL(28,2)) AS surrender_amount,
       CAST(f.sell_amount - f.surrender_amount AS DECIMAL(29,2)) AS net_flow
FROM f LEFT JOIN staff s ON s.user_id = f.agent_id
