-- SIP accounts with months lacking an approved purchase between first and last purchase month.
WITH m AS (
    SELECT DISTINCT ua.investor_account_id, CAST(date_trunc('month', ua.business_date) AS DATE) AS month
    FROM unit_applications ua JOIN accounts a ON a.investor_account_id = ua.investor_account_id
    WHERE a.investment_type_id = 1 AND ua.business_date IS NOT NULL
      AND lower(rtrim(ua.sell_surr_flag)) = 'sell' AND lower(rtrim(ua.msg_status)) = 'approved'
)
SELECT investor_account_id, min(month) AS first_month, max(month) AS last_month,
       CAST(count(*) AS BIGINT) AS paid_months,
       CAST(date_diff('month', min(month), max(month)) + 1 - count(*) AS BIGINT) AS missed_months
FROM m GROUP BY investor_account_id
HAVING date_diff('month', min(month), max(month)) + 1 - count(*) > 0
