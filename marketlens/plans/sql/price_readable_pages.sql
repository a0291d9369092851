-- Shared step: every readable status-200 landing of a price page, copies collapsed.
SELECT DISTINCT ON (seq) run_id, snapshot, page_no, seq, account_id, body
FROM price_pages
WHERE http_status = 200 AND json_valid(body) AND json_type(body, '$.items') = 'ARRAY'
