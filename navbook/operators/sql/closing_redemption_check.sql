-- Accounts closed by a redemption leaving a tiny residue, or with dividend units redeemed.
WITH last_app AS (
    SELECT a.investor_account_id FROM unit_applications a
    WHERE a.business_date IS NOT NULL AND a.investor_account_id IS NOT NULL
      AND lower(rtrim(a.sell_surr_flag)) = 'surr'
      AND NOT EXISTS (
          SELECT 1 FROM unit_applications b
          WHERE b.investor_account_id = a.investor_account_id AND b.business_date IS NOT NULL
            AND (b.business_date > a.business_date
                 OR (b.business_date = a.business_date AND b.investor_unit_app_id > a.investor_unit_app_id)))
), totals AS (
    SELECT investor_account_id,
           CAST(sum(CASE WHEN lower(rtrim(sell_surr_flag)) = 'sell' THEN coalesce(no_of_units, 0)
                         WHEN lower(rtrim(sell_surr_flag)) = 'surr' THEN -coalesce(no_of_units, 0) ELSE 0 END)
                AS DECIMAL(28,4)) AS net_without_div,
           CAST(sum(CASE WHEN lower(rtrim(sell_surr_flag)) IN ('sell', 'div') THEN coalesce(no_of_units, 0)
                         WHEN lower(rtrim(sell_surr_flag)) = 'surr' THEN -coalesce(no_of_units, 0) ELSE 0 END)
                AS DECIMAL(28,4)) AS net_with_div
    FROM unit_applications GROUP BY investor_account_id
)
SELECT t.investor_account_id, t.net_without_div, t.net_with_div
FROM totals t JOIN last_app l ON l.investor_account_id = t.investor_account_id
WHERE (t.net_with_div <> 0 AND abs(t.net_with_div) < 0.01) OR t.net_without_div < 0
