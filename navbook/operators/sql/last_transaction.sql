-- Per account, the money movement with the highest id.
SELECT DISTINCT t.investor_account_id, t.transaction_details_id, t.business_date, t.transaction_amount
FROM transactions t
WHERE t.investor_account_id IS NOT NULL
  AND t.transaction_details_id = (
      SELECT max(t2.transaction_details_id) FROM transactions t2
      WHERE t2.investor_account_id = t.investor_account_id)
