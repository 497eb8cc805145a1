-- Approved redemption money in [$start, $end].
SELECT CAST(sum(total_amount) AS DECIMAL(28,2)) AS total_surrender_amount
FROM unit_applications
WHERE business_date BETWEEN $start AND $end
  AND lower(rtrim(msg_status)) = 'approved'
  AND lower(rtrim(sell_surr_flag)) = 'surr'
