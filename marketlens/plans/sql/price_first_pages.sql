-- Shared step: status-200 price pages, the first landing (lowest seq) of each page.
SELECT DISTINCT ON (run_id, snapshot, page_no) run_id, snapshot, page_no, seq, account_id, body
FROM price_pages
WHERE http_status = 200
ORDER BY run_id, snapshot, page_no, seq
