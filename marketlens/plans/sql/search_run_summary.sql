-- Batches of each search run: landed, delivered, retried, failed, and the items delivered.
WITH responses AS (
    SELECT DISTINCT ON (seq) account_id, run_id, batch_no, seq,
           CASE WHEN http_status = 200 AND json_valid(body) AND json_type(body, '$.data.items') = 'ARRAY'
                THEN CAST(json_array_length(json_extract(body, '$.data.items')) AS BIGINT) END AS items
    FROM search_responses),
batches AS (
    SELECT account_id, run_id, batch_no, count(*) AS responses,
           arg_max(items, seq) FILTER (WHERE items IS NOT NULL) AS items
    FROM responses GROUP BY ALL)
SELECT account_id, run_id, count(*) AS batches, count(items) AS delivered,
       count(*) FILTER (WHERE responses > 1) AS retried,
       coalesce(list(batch_no ORDER BY batch_no) FILTER (WHERE items IS NULL), []) AS failed_batches,
       CAST(coalesce(sum(items), 0) AS BIGINT) AS items
FROM batches GROUP BY account_id, run_id
