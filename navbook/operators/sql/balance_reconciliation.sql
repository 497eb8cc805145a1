-- Snapshots whose balance differs from the running ledger balance at their application.
WITH ledger AS (
    SELECT investor_unit_app_id, investor_account_id,
           sum(CAST(CASE WHEN lower(rtrim(sell_surr_flag)) IN ('sell', 'div') THEN coalesce(no_of_units, 0) WHEN lower(rtrim(sell_surr_flag)) = 'surr' THEN -coalesce(no_of_units, 0) ELSE 0 END AS DECIMAL(18,4))) OVER (PARTITION BY investor_account_id
                              ORDER BY business_date ASC NULLS LAST, investor_unit_app_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ledger_units
    FROM unit_applications WHERE investor_account_id IS NOT NULL
)
SELECT s.investor_unit_stock_id, l.investor_account_id, s.remaining_units,
       CAST(l.ledger_units AS DECIMAL(28,4)) AS ledger_units,
       CAST(s.remaining_units - l.ledger_units AS DECIMAL(29,4)) AS difference
FROM unit_stock s JOIN ledger l ON l.investor_unit_app_id = s.investor_unit_app_id
WHERE s.remaining_units IS NOT NULL
  AND s.remaining_units <> greatest(l.ledger_units, 0)
