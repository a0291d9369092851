-- Unreadable status-200 poll bodies and refused elements, with a reason.
WITH poll_rows AS ({ad_poll_rows})
SELECT DISTINCT seq, CAST(NULL AS INTEGER) AS element_no, account_id, 'unreadable_body' AS reason
FROM ad_stat_polls
WHERE http_status = 200 AND (body IS NULL OR NOT json_valid(body))
UNION ALL
SELECT seq, element_no, account_id, reason FROM poll_rows WHERE reason IS NOT NULL
