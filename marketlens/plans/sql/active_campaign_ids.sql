-- Running campaign ids (status 9) of each landed list; repeats and id 0 kept.
WITH elements AS ({campaign_elements})
SELECT account_id, seq, element_no, advert_id AS campaign_id
FROM elements
WHERE status = 9 AND advert_id IS NOT NULL
