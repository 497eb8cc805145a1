-- Approved purchase and redemption money per calendar month with a dated application.
SELECT CAST(date_trunc('month', business_date) AS DATE) AS month,
       CAST(coalesce(sum(CASE WHEN lower(rtrim(sell_surr_flag)) = 'sell' AND lower(rtrim(msg_status)) = 'approved'
                               AND lower(rtrim(honor_dishonor_cancel)) = 'h' THEN total_amount END), 0) AS DECIMAL(28,2)) AS sell_amount,
       CAST(coalesce(sum(CASE WHEN lower(rtrim(sell_surr_flag)) = 'surr' AND lower(rtrim(msg_status)) = 'approved'
                               THEN total_amount END), 0) AS DECIMAL(28,2)) AS surrender_amount
FROM unit_applications WHERE business_date IS NOT NULL GROUP BY 1
