-- Price dates with repeated rows; conflict when the price pairs differ.
SELECT portfolio_id, nav_date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT coalesce(CAST(sell_price AS VARCHAR), 'NULL') || '|'
                        || coalesce(CAST(surrender_price_less AS VARCHAR), 'NULL')) AS BIGINT) AS distinct_prices,
       min(sell_price) AS min_sell_price, max(sell_price) AS max_sell_price,
       count(DISTINCT coalesce(CAST(sell_price AS VARCHAR), 'NULL') || '|'
                      || coalesce(CAST(surrender_price_less AS VARCHAR), 'NULL')) > 1 AS conflict
FROM nav GROUP BY portfolio_id, nav_date HAVING count(*) > 1
