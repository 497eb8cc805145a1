-- NULL and dangling values of each reference column.
SELECT 'accounts' AS table_name, 'investor_details_id' AS column_name,
       CAST(count(*) FILTER (WHERE c.investor_details_id IS NULL) AS BIGINT) AS null_rows,
       CAST(count(*) FILTER (WHERE c.investor_details_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM investors p WHERE p.investor_details_id = c.investor_details_id)) AS BIGINT) AS orphan_rows,
       CAST(count(DISTINCT c.investor_details_id) FILTER (WHERE c.investor_details_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM investors p WHERE p.investor_details_id = c.investor_details_id)) AS BIGINT) AS orphan_values
FROM accounts c
UNION ALL
SELECT 'accounts' AS table_name, 'portfolio_id' AS column_name,
       CAST(count(*) FILTER (WHERE c.portfolio_id IS NULL) AS BIGINT) AS null_rows,
       CAST(count(*) FILTER (WHERE c.portfolio_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM funds p WHERE p.portfolio_id = c.portfolio_id)) AS BIGINT) AS orphan_rows,
       CAST(count(DISTINCT c.portfolio_id) FILTER (WHERE c.portfolio_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM funds p WHERE p.portfolio_id = c.portfolio_id)) AS BIGINT) AS orphan_values
FROM accounts c
UNION ALL
SELECT 'unit_applications' AS table_name, 'investor_account_id' AS column_name,
       CAST(count(*) FILTER (WHERE c.investor_account_id IS NULL) AS BIGINT) AS null_rows,
       CAST(count(*) FILTER (WHERE c.investor_account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts p WHERE p.investor_account_id = c.investor_account_id)) AS BIGINT) AS orphan_rows,
       CAST(count(DISTINCT c.investor_account_id) FILTER (WHERE c.investor_account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts p WHERE p.investor_account_id = c.investor_account_id)) AS BIGINT) AS orphan_values
FROM unit_applications c
UNION ALL
SELECT 'unit_stock' AS table_name, 'investor_unit_app_id' AS column_name,
       CAST(count(*) FILTER (WHERE c.investor_unit_app_id IS NULL) AS BIGINT) AS null_rows,
       CAST(count(*) FILTER (WHERE c.investor_unit_app_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM unit_applications p WHERE p.investor_unit_app_id = c.investor_unit_app_id)) AS BIGINT) AS orphan_rows,
       CAST(count(DISTINCT c.investor_unit_app_id) FILTER (WHERE c.investor_unit_app_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM unit_applications p WHERE p.investor_unit_app_id = c.investor_unit_app_id)) AS BIGINT) AS orphan_values
FROM unit_stock c
UNION ALL
SELECT 'unit_stock' AS table_name, 'portfolio_id' AS column_name,
       CAST(count(*) FILTER (WHERE c.portfolio_id IS NULL) AS BIGINT) AS null_rows,
       CAST(count(*) FILTER (WHERE c.portfolio_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM funds p WHERE p.portfolio_id = c.portfolio_id)) AS BIGINT) AS orphan_rows,
       CAST(count(DISTINCT c.portfolio_id) FILTER (WHERE c.portfolio_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM funds p WHERE p.portfolio_id = c.portfolio_id)) AS BIGINT) AS orphan_values
FROM unit_stock c
UNION ALL
SELECT 'transactions' AS table_name, 'investor_account_id' AS column_name,
       CAST(count(*) FILTER (WHERE c.investor_account_id IS NULL) AS BIGINT) AS null_rows,
       CAST(count(*) FILTER (WHERE c.investor_account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts p WHERE p.investor_account_id = c.investor_account_id)) AS BIGINT) AS orphan_rows,
       CAST(count(DISTINCT c.investor_account_id) FILTER (WHERE c.investor_account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts p WHERE p.investor_account_id = c.investor_account_id)) AS BIGINT) AS orphan_values
FROM transactions c
UNION ALL
SELECT 'investors' AS table_name, 'occupation_id' AS column_name,
       CAST(count(*) FILTER (WHERE c.occupation_id IS NULL) AS BIGINT) AS null_rows,
       CAST(count(*) FILTER (WHERE c.occupation_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM occupations p WHERE p.occupation_id = c.occupation_id)) AS BIGINT) AS orphan_rows,
       CAST(count(DISTINCT c.occupation_id) FILTER (WHERE c.occupation_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM occupations p WHERE p.occupation_id = c.occupation_id)) AS BIGINT) AS orphan_values
FROM investors c
UNION ALL
SELECT 'investors' AS table_name, 'agent_id' AS column_name,
       CAST(count(*) FILTER (WHERE c.agent_id IS NULL) AS BIGINT) AS null_rows,
       CAST(count(*) FILTER (WHERE c.agent_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM staff p WHERE p.user_id = c.agent_id)) AS BIGINT) AS orphan_rows,
       CAST(count(DISTINCT c.agent_id) FILTER (WHERE c.agent_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM staff p WHERE p.user_id = c.agent_id)) AS BIGINT) AS orphan_values
FROM investors c
