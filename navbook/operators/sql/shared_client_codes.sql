-- Client codes held by two or more investor rows.
SELECT portfolio_code, CAST(count(*) AS BIGINT) AS investors,
       list_sort(list(investor_details_id)) AS investor_ids
FROM investors WHERE portfolio_code IS NOT NULL
GROUP BY portfolio_code HAVING count(*) >= 2
