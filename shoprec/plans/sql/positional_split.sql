-- needs: labelled
SELECT visitorid, itemid, position, position > (4 * count(*) OVER ()) // 5 AS is_validation FROM (
  SELECT visitorid, itemid, row_number() OVER (ORDER BY visitorid, rank, itemid) AS position FROM labelled
)
