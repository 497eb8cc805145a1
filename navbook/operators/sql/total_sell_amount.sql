-- Approved, honoured purchase money in [$start, $end].
SELECT CAST(sum(total_amount) AS DECIMAL(28,2)) AS total_sell_amount
FROM unit_applications
WHERE business_date BETWEEN $start AND $end
  AND lower(rtrim(msg_status)) = 'approved'
  AND lower(rtrim(honor_dishonor_cancel)) = 'h'
  AND lower(rtrim(sell_surr_flag)) = 'sell'
