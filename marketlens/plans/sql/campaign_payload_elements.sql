-- Landed campaign lists, one row per campaign element.
WITH elements AS ({campaign_elements})
SELECT account_id, seq, element_no, advert_id, status FROM elements
