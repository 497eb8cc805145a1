-- Month-end price per fund and month and its change over the previous month-end price.
WITH me AS (
    SELECT portfolio_id, CAST(date_trunc('month', nav_date) AS DATE) AS month, max(nav_date) AS month_end_date
    FROM nav WHERE sell_price IS NOT NULL GROUP BY 1, 2
), mp AS (
    SELECT me.*, (SELECT max(n.sell_price) FROM nav n
                  WHERE n.portfolio_id = me.portfolio_id AND n.nav_date = me.month_end_date) AS month_end_price
    FROM me
)
SELECT a.portfolio_id, a.month, a.month_end_date, a.month_end_price,
       CAST(a.month_end_price AS DOUBLE) / CAST(b.month_end_price AS DOUBLE) - 1 AS monthly_return
FROM mp a LEFT JOIN mp b
  ON b.portfolio_id = a.portfolio_id AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)
