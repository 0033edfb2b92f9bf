-- needs: served_once, item_props, item_bands
WITH lists AS (
  SELECT model_version, request_id,
         count(DISTINCT categoryid) / nullif(count(categoryid), 0)::DOUBLE AS category_share,
         count(DISTINCT band) / nullif(count(band), 0)::DOUBLE AS price_band_share
  FROM served_once LEFT JOIN item_props USING (itemid) LEFT JOIN item_bands USING (itemid)
  GROUP BY model_version, request_id
)
SELECT model_version, count(*) AS lists, avg(category_share) AS category_share, avg(price_band_share) AS price_band_share
FROM lists GROUP BY model_version
