-- Money in, money out and value held per client and fund at $as_of.
WITH apps AS (
    SELECT i.portfolio_code, f.portfolio_name AS fund_name, a.portfolio_id, a.investor_account_id,
           lower(rtrim(u.sell_surr_flag)) AS flag, u.total_amount,
           CASE WHEN lower(rtrim(sell_surr_flag)) IN ('sell', 'div') THEN coalesce(no_of_units, 0) WHEN lower(rtrim(sell_surr_flag)) = 'surr' THEN -coalesce(no_of_units, 0) ELSE 0 END AS units
    FROM unit_applications u JOIN accounts a USING (investor_account_id)
    JOIN investors i ON i.investor_details_id = a.investor_details_id JOIN funds f ON f.portfolio_id = a.portfolio_id
    WHERE u.business_date <= $as_of AND i.portfolio_code IS NOT NULL AND f.portfolio_name IS NOT NULL
), held AS (
    SELECT portfolio_code, fund_name, portfolio_id, investor_account_id, sum(units) AS units FROM apps GROUP BY ALL
), valued AS (
    SELECT h.portfolio_code, h.fund_name, h.units,
           (SELECT n.sell_price FROM nav n WHERE n.portfolio_id = h.portfolio_id AND n.nav_date <= $as_of AND n.sell_price IS NOT NULL
            ORDER BY n.nav_date DESC, n.sell_price DESC LIMIT 1) AS price
    FROM held h
), worth AS (
    SELECT portfolio_code, fund_name,
           CASE WHEN count(*) FILTER (WHERE units <> 0 AND price IS NULL) = 0
                THEN round(coalesce(sum(CAST(units AS DECIMAL(19,4)) * price), 0), 2) END AS held_value
    FROM valued GROUP BY ALL
), money AS (
    SELECT portfolio_code, fund_name, coalesce(sum(total_amount) FILTER (WHERE flag = 'sell'), 0) AS invested,
           coalesce(sum(total_amount) FILTER (WHERE flag = 'surr'), 0) AS redeemed,
           count(*) FILTER (WHERE flag IN ('sell', 'surr') AND total_amount IS NULL) AS missing_amounts
    FROM apps GROUP BY ALL
)
SELECT portfolio_code, fund_name, invested, redeemed, missing_amounts, held_value,
       redeemed + held_value - invested AS total_return
FROM money JOIN worth USING (portfolio_code, fund_name)
