-- needs: props_all
WITH counted AS (
  SELECT (SELECT count(*) FROM shop_events) AS events, (SELECT count(*) FROM props_all) AS props,
         (SELECT count(*) FROM category_tree) AS tree
),
conflicts AS (SELECT itemid, property, "timestamp" FROM props_all GROUP BY ALL HAVING count(DISTINCT value) > 1),
named AS (
  SELECT CASE WHEN regexp_full_match(trim(value), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_replace(trim(value), '\.0+$', '') AS BIGINT) END AS id
  FROM props_all WHERE property = 'categoryid' AND value IS NOT NULL
),
parents AS (
  SELECT CASE WHEN regexp_full_match(trim(parentid), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_replace(trim(parentid), '\.0+$', '') AS BIGINT) END AS id
  FROM category_tree
)
SELECT 'events' AS source, 'missing_item' AS check_name, events AS row_count,
       (SELECT count(*) FROM shop_events WHERE itemid IS NULL) AS failed_count FROM counted
UNION ALL SELECT 'events', 'unknown_event', events,
       (SELECT count(*) FROM shop_events WHERE event IS NULL OR event NOT IN ('view', 'addtocart', 'transaction')) FROM counted
UNION ALL SELECT 'events', 'repeated_row', events, events - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_events)) FROM counted
UNION ALL SELECT 'item_properties', 'missing_value', props, (SELECT count(*) FROM props_all WHERE value IS NULL) FROM counted
UNION ALL SELECT 'item_properties', 'bad_price', props,
       (SELECT count(*) FROM props_all WHERE property = 'price' AND value IS NOT NULL
          AND NOT regexp_full_match(trim(value), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')) FROM counted
UNION ALL SELECT 'item_properties', 'unknown_category', props,
       (SELECT count(*) FROM named WHERE id IS NULL OR NOT EXISTS (SELECT 1 FROM category_tree t WHERE t.categoryid = id)) FROM counted
UNION ALL SELECT 'item_properties', 'conflicting_value', props,
       (SELECT count(*) FROM props_all JOIN conflicts USING (itemid, property, "timestamp")) FROM counted
UNION ALL SELECT 'item_properties', 'repeated_row', props, props - (SELECT count(*) FROM (SELECT DISTINCT * FROM props_all)) FROM counted
UNION ALL SELECT 'category_tree', 'unknown_parent', tree,
       (SELECT count(*) FROM parents WHERE id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM category_tree t WHERE t.categoryid = id)) FROM counted
UNION ALL SELECT 'category_tree', 'repeated_row', tree, tree - (SELECT count(*) FROM (SELECT DISTINCT * FROM category_tree)) FROM counted
