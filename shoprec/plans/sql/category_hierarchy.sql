-- needs: tree_clean
WITH RECURSIVE edges AS (
  SELECT DISTINCT parentid AS ancestor, categoryid AS node FROM tree_clean WHERE parentid IS NOT NULL
),
closure(ancestor, node) AS (
  SELECT ancestor, node FROM edges WHERE ancestor <> node
  UNION
  SELECT c.ancestor, e.node FROM closure c JOIN edges e ON c.node = e.ancestor WHERE c.ancestor <> e.node
),
nodes AS (SELECT ancestor AS categoryid FROM edges UNION SELECT node FROM edges)
SELECT n.categoryid,
       (SELECT count(DISTINCT ancestor) FROM closure c WHERE c.node = n.categoryid) AS depth,
       (SELECT count(DISTINCT node) FROM closure c WHERE c.ancestor = n.categoryid) AS subcategories
FROM nodes n
