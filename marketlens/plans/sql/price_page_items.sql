-- Every item of the first readable landing of each price page, whatever the totals say.
SELECT i.account_id, run_id, snapshot, page_no, item_no, offer_id, product_id, price, min_price
FROM ({price_landed_items}) i
JOIN (SELECT run_id, snapshot, page_no, min(seq) AS seq
      FROM ({price_readable_pages}) GROUP BY ALL) f USING (run_id, snapshot, page_no, seq)
