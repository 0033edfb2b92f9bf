-- needs: resolved, ranked_all
WITH v AS (SELECT DISTINCT visitorid FROM resolved WHERE found),
rows AS (
  SELECT u.visitorid, 0 AS rank, CAST(NULL AS BIGINT) AS itemid, u.factors FROM user_factors u JOIN v USING (visitorid)
  UNION ALL
  SELECT r.visitorid, CAST(r.als_rank AS INTEGER), r.itemid, i.factors
  FROM ranked_all r JOIN v USING (visitorid) JOIN item_factors i ON i.itemid = r.itemid
  WHERE r.als_rank <= 10
)
SELECT visitorid, CAST(rank AS INTEGER) AS rank, itemid, CAST(generate_subscripts(factors, 1) - 1 AS INTEGER) AS factor_index,
       unnest(factors) AS value
FROM rows
