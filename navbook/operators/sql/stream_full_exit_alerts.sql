-- Per account, the first redemption (in id order) after which sell less surr units is exactly 0.
WITH running AS (
    SELECT investor_account_id, investor_unit_app_id, business_date, lower(rtrim(sell_surr_flag)) AS flag,
           sum(CASE WHEN lower(rtrim(sell_surr_flag)) = 'sell' THEN coalesce(no_of_units, 0)
                    WHEN lower(rtrim(sell_surr_flag)) = 'surr' THEN -coalesce(no_of_units, 0) ELSE 0 END)
               OVER (PARTITION BY investor_account_id ORDER BY investor_unit_app_id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total
    FROM unit_applications WHERE investor_account_id IS NOT NULL
)
SELECT investor_account_id, investor_unit_app_id, business_date FROM (
    SELECT *, row_number() OVER (PARTITION BY investor_account_id ORDER BY investor_unit_app_id) AS k
    FROM running WHERE flag = 'surr' AND total = 0
) WHERE k = 1
