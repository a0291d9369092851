-- Refused search responses (item_no null) and refused items, with a reason.
WITH items AS ({search_items}),
responses AS (SELECT DISTINCT ON (seq) seq, account_id, http_status, body FROM search_responses)
SELECT seq, CAST(NULL AS INTEGER) AS item_no, account_id,
       CASE WHEN http_status <> 200 THEN 'failed_status'
            WHEN body IS NULL OR NOT json_valid(body) THEN 'unreadable_body'
            ELSE 'no_items' END AS reason
FROM responses
WHERE http_status <> 200 OR body IS NULL OR NOT json_valid(body)
   OR coalesce(json_type(body, '$.data.items'), '') <> 'ARRAY'
UNION ALL
SELECT seq, item_no, account_id, reason FROM items WHERE reason IS NOT NULL
