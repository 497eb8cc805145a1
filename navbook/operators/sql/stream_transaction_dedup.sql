-- Each distinct money-movement row once.
SELECT DISTINCT transaction_details_id, investor_account_id, business_date, transaction_amount FROM transactions
