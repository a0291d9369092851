-- Shared step: items of the first landing of each price page.
SELECT i.*
FROM ({price_landed_items}) i
JOIN ({price_first_pages}) f USING (run_id, snapshot, page_no, seq)
