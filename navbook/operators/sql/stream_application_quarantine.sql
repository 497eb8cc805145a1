-- Applications with an unusable account, flag, status or units, with the first failing reason.
SELECT * FROM (
    SELECT *, CASE WHEN investor_account_id IS NULL THEN 'account_null'
                   WHEN sell_surr_flag IS NULL OR lower(rtrim(sell_surr_flag)) NOT IN ('sell', 'div', 'surr') THEN 'flag'
                   WHEN msg_status IS NULL THEN 'status'
                   WHEN no_of_units IS NULL OR no_of_units <= 0 THEN 'units' END AS reason
    FROM unit_applications
) WHERE reason IS NOT NULL
