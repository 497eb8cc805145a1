-- Money moved between funds, paid out and newly invested, per month.
WITH net AS (
    SELECT CAST(date_trunc('month', u.business_date) AS DATE) AS month, a.portfolio_id AS fund,
           coalesce('i' || a.investor_details_id, 'a' || a.investor_account_id) AS holder,
           sum(CASE WHEN lower(rtrim(u.msg_status)) <> 'approved' THEN 0
                    WHEN lower(rtrim(u.sell_surr_flag)) = 'sell' AND lower(rtrim(u.honor_dishonor_cancel)) = 'h' THEN u.total_amount
                    WHEN lower(rtrim(u.sell_surr_flag)) = 'surr' AND u.msg_status IS NOT NULL THEN -u.total_amount END) AS net
    FROM unit_applications u JOIN accounts a USING (investor_account_id)
    WHERE u.business_date IS NOT NULL AND a.portfolio_id IS NOT NULL
      AND u.msg_status IS NOT NULL GROUP BY ALL HAVING net <> 0
), moved AS (
    SELECT *, coalesce(sum(-net) FILTER (WHERE net < 0) OVER w, 0)::DOUBLE AS lost,
           coalesce(sum(net) FILTER (WHERE net > 0) OVER w, 0)::DOUBLE AS gained
    FROM net WINDOW w AS (PARTITION BY month, holder)
), flows AS (
    SELECT a.month, a.fund AS source, b.fund AS target, least(a.lost, a.gained) * (-a.net / a.lost) * (b.net / a.gained) AS amount
    FROM moved a JOIN moved b ON a.month = b.month AND a.holder = b.holder AND a.net < 0 AND b.net > 0
    UNION ALL SELECT month, fund, NULL, -net * (1 - gained / lost) FROM moved WHERE net < 0 AND lost > gained
    UNION ALL SELECT month, NULL, fund, net * (1 - lost / gained) FROM moved WHERE net > 0 AND gained > lost
)
SELECT month, source AS from_portfolio_id, target AS to_portfolio_id, count(*) AS investors, sum(amount) AS amount
FROM flows GROUP BY ALL
