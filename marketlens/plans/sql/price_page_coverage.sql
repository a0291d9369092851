-- Per run and snapshot: expected pages, landed pages, missing page numbers, completeness.
WITH firsts AS ({price_first_pages}),
expected AS ({price_expected_pages}),
pairs AS (SELECT run_id, snapshot, min(account_id) AS account_id FROM price_pages GROUP BY ALL),
stats AS (
    SELECT f.run_id, f.snapshot,
           count(*) FILTER (WHERE e.expected IS NULL OR f.page_no BETWEEN 1 AND e.expected) AS landed,
           list(f.page_no) AS pages
    FROM firsts f LEFT JOIN expected e USING (run_id, snapshot)
    GROUP BY f.run_id, f.snapshot)
SELECT p.run_id, p.snapshot, p.account_id, e.expected, coalesce(s.landed, 0) AS landed,
       CASE WHEN e.expected IS NULL THEN CAST([] AS INTEGER[])
            ELSE list_sort(CAST(list_filter(range(1, e.expected + 1),
                                            lambda x: NOT coalesce(list_contains(s.pages, CAST(x AS INTEGER)), false))
                                AS INTEGER[])) END AS missing,
       coalesce(coalesce(s.landed, 0) = e.expected, false) AS complete
FROM pairs p
LEFT JOIN expected e USING (run_id, snapshot)
LEFT JOIN stats s USING (run_id, snapshot)
