-- needs: item_bands
SELECT itemid, price, CASE band WHEN 1 THEN 'very_low' WHEN 2 THEN 'low' WHEN 3 THEN 'medium' WHEN 4 THEN 'high' WHEN 5 THEN 'very_high' END AS price_bucket FROM item_bands
