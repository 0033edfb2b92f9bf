WITH v AS (
  SELECT itemid, CAST(factors AS DOUBLE[]) AS f FROM item_factors WHERE list_bool_or(list_transform(factors, lambda x: x <> 0))
),
sims AS (
  SELECT a.itemid, b.itemid AS similar_itemid,
         CASE WHEN a.itemid = b.itemid THEN 1.0
              ELSE list_inner_product(a.f, b.f) / (sqrt(list_inner_product(a.f, a.f)) * sqrt(list_inner_product(b.f, b.f))) END AS similarity
  FROM v a CROSS JOIN v b
)
SELECT itemid, CAST(rank AS INTEGER) AS rank, similar_itemid, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY itemid ORDER BY (itemid = similar_itemid) DESC, similarity DESC, similar_itemid ASC) AS rank FROM sims
) WHERE rank <= 10
