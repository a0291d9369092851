-- Offers that differ between a run's before snapshot and the after snapshot of the account's previous run.
WITH first_pages AS (
    SELECT DISTINCT ON (account_id, run_id, snapshot, page_no) account_id, run_id, snapshot, page_no,
           CASE WHEN json_valid(body) THEN body END AS body
    FROM price_pages WHERE http_status = 200
    ORDER BY account_id, run_id, snapshot, page_no, seq),
totals AS (
    SELECT account_id, run_id, snapshot, CAST(greatest(1, ceil(total / 1000.0)) AS BIGINT) AS expected
    FROM (SELECT *, TRY_CAST(json_extract_string(body, '$.total') AS BIGINT) AS total
          FROM first_pages WHERE page_no = 1)
    WHERE total IS NOT NULL),
wanted AS (
    SELECT f.*, t.expected FROM first_pages f JOIN totals t USING (account_id, run_id, snapshot)
    WHERE f.page_no BETWEEN 1 AND t.expected AND json_type(f.body, '$.items') = 'ARRAY'),
complete AS (
    SELECT account_id, run_id, snapshot FROM wanted GROUP BY ALL HAVING count(*) = any_value(expected)),
runs AS (
    SELECT account_id, run_id, lag(run_id) OVER (PARTITION BY account_id ORDER BY started_at, run_id) AS prev_run_id
    FROM (SELECT account_id, run_id, min(captured_at) AS started_at FROM price_pages GROUP BY ALL)),
pairs AS (
    SELECT r.* FROM runs r
    JOIN complete b ON b.account_id = r.account_id AND b.run_id = r.run_id AND b.snapshot = 'before'
    JOIN complete a ON a.account_id = r.account_id AND a.run_id = r.prev_run_id AND a.snapshot = 'after'),
items AS (
    SELECT DISTINCT ON (account_id, run_id, snapshot, offer_id, product_id) *
    FROM (SELECT w.account_id, w.run_id, w.snapshot, w.page_no, t.n,
                 json_extract_string(e, '$.offer_id') AS offer_id,
                 TRY_CAST(json_extract_string(e, '$.product_id') AS BIGINT) AS product_id,
                 TRY_CAST(json_extract_string(e, '$.price.price') AS DECIMAL(18,2)) AS price,
                 TRY_CAST(json_extract_string(e, '$.price.min_price') AS DECIMAL(18,2)) AS min_price
          FROM wanted w, range(CAST(json_array_length(w.body, '$.items') AS BIGINT)) t(n),
               LATERAL (SELECT json_extract(w.body, '$.items[' || t.n || ']') AS e) x)
    ORDER BY account_id, run_id, snapshot, offer_id, product_id, page_no DESC, n DESC),
later AS (SELECT p.prev_run_id, i.* FROM pairs p JOIN items i
          ON i.account_id = p.account_id AND i.run_id = p.run_id AND i.snapshot = 'before'),
earlier AS (SELECT p.run_id AS next_run_id, i.* FROM pairs p JOIN items i
            ON i.account_id = p.account_id AND i.run_id = p.prev_run_id AND i.snapshot = 'after')
SELECT coalesce(l.account_id, e.account_id) AS account_id, coalesce(l.run_id, e.next_run_id) AS run_id,
       coalesce(l.prev_run_id, e.run_id) AS prev_run_id,
       CASE WHEN l.run_id IS NULL THEN e.offer_id ELSE l.offer_id END AS offer_id,
       CASE WHEN l.run_id IS NULL THEN e.product_id ELSE l.product_id END AS product_id,
       CASE WHEN e.run_id IS NULL THEN 'added' WHEN l.run_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       e.price AS prev_price, l.price, e.min_price AS prev_min_price, l.min_price
FROM later l FULL JOIN earlier e
  ON l.account_id = e.account_id AND l.run_id = e.next_run_id
 AND l.offer_id IS NOT DISTINCT FROM e.offer_id AND l.product_id IS NOT DISTINCT FROM e.product_id
WHERE l.run_id IS NULL OR e.run_id IS NULL OR l.price IS DISTINCT FROM e.price
   OR l.min_price IS DISTINCT FROM e.min_price
