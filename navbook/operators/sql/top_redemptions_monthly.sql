-- Per month, accounts with the ten largest approved redemption totals (ties share a rank).
WITH t AS (
    SELECT CAST(date_trunc('month', business_date) AS DATE) AS month, investor_account_id,
           CAST(sum(total_amount) AS DECIMAL(28,2)) AS amount
    FROM unit_applications
    WHERE lower(rtrim(sell_surr_flag)) = 'surr' AND lower(rtrim(msg_status)) = 'approved'
      AND total_amount IS NOT NULL AND business_date IS NOT NULL AND investor_account_id IS NOT NULL
    GROUP BY 1, 2
)
SELECT month, investor_account_id, amount, CAST(rnk AS INTEGER) AS rank FROM (
    SELECT t.*, 1 + (SELECT count(*) FROM t t2 WHERE t2.month = t.month AND t2.amount > t.amount) AS rnk
    FROM t
) WHERE rnk <= 10
