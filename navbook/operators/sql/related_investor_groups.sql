-- Investors reached from each other over shared codes, e-mails and mobile numbers.
WITH RECURSIVE details AS (
    SELECT investor_details_id AS id, 'c' || portfolio_code AS detail FROM investors WHERE trim(portfolio_code) <> ''
    UNION SELECT investor_details_id, 'e' || lower(trim(email, E' \t\n\r')) FROM investors WHERE trim(email, E' \t\n\r') <> ''
    UNION SELECT id, 'm' || number FROM (
        SELECT investor_details_id AS id, regexp_replace(unnest(string_split(mobile, ';')), '[^0-9]', '', 'g') AS number FROM investors
    ) WHERE number <> ''
), links AS (
    SELECT DISTINCT a.id, b.id AS other FROM details a JOIN details b USING (detail)
), reached AS (
    SELECT investor_details_id AS id, investor_details_id AS other FROM investors
    UNION SELECT r.id, l.other FROM reached r JOIN links l ON l.id = r.other
)
SELECT id AS investor_details_id, min(other) AS group_id, count(DISTINCT other) AS group_size FROM reached GROUP BY id
