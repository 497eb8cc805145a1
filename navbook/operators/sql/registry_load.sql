-- Rows read, written and quarantined (NULL key) per registry table.
SELECT 'investors' AS table_name, CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(*) FILTER (WHERE investor_details_id IS NOT NULL) AS BIGINT) AS rows_written,
       CAST(count(*) FILTER (WHERE investor_details_id IS NULL) AS BIGINT) AS rows_quarantined FROM investors
UNION ALL SELECT 'accounts', count(*), count(*) FILTER (WHERE investor_account_id IS NOT NULL),
       count(*) FILTER (WHERE investor_account_id IS NULL) FROM accounts
UNION ALL SELECT 'unit_applications', count(*), count(*) FILTER (WHERE investor_unit_app_id IS NOT NULL),
       count(*) FILTER (WHERE investor_unit_app_id IS NULL) FROM unit_applications
UNION ALL SELECT 'unit_stock', count(*), count(*) FILTER (WHERE investor_unit_stock_id IS NOT NULL),
       count(*) FILTER (WHERE investor_unit_stock_id IS NULL) FROM unit_stock
UNION ALL SELECT 'transactions', count(*), count(*) FILTER (WHERE transaction_details_id IS NOT NULL),
       count(*) FILTER (WHERE transaction_details_id IS NULL) FROM transactions
UNION ALL SELECT 'nav', count(*), count(*) FILTER (WHERE portfolio_id IS NOT NULL AND nav_date IS NOT NULL),
       count(*) FILTER (WHERE portfolio_id IS NULL OR nav_date IS NULL) FROM nav
UNION ALL SELECT 'funds', count(*), count(*) FILTER (WHERE portfolio_id IS NOT NULL),
       count(*) FILTER (WHERE portfolio_id IS NULL) FROM funds
UNION ALL SELECT 'staff', count(*), count(*) FILTER (WHERE user_id IS NOT NULL),
       count(*) FILTER (WHERE user_id IS NULL) FROM staff
UNION ALL SELECT 'occupations', count(*), count(*) FILTER (WHERE occupation_id IS NOT NULL),
       count(*) FILTER (WHERE occupation_id IS NULL) FROM occupations
UNION ALL SELECT 'business_calendar', count(*), count(*) FILTER (WHERE business_date IS NOT NULL),
       count(*) FILTER (WHERE business_date IS NULL) FROM business_calendar
UNION ALL SELECT 'fund_returns', count(*), count(*) FILTER (WHERE portfolio_code IS NOT NULL AND fund_name IS NOT NULL),
       count(*) FILTER (WHERE portfolio_code IS NULL OR fund_name IS NULL) FROM fund_returns
