-- Investors whose employee code and agent id disagree or dangle.
SELECT * FROM (
    SELECT i.investor_details_id, i.employee_code, i.agent_id, s.employee_code AS agent_code,
           CASE WHEN i.agent_id IS NULL THEN 'agent_missing'
                WHEN s.user_id IS NULL THEN 'agent_unknown'
                WHEN i.employee_code IS NULL THEN 'code_missing'
                WHEN lower(rtrim(i.employee_code)) IS DISTINCT FROM lower(rtrim(s.employee_code)) THEN 'mismatch'
           END AS issue
    FROM investors i LEFT JOIN staff s ON s.user_id = i.agent_id
) WHERE issue IS NOT NULL
