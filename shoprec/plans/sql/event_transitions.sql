-- needs: ordered_events
WITH pairs AS (
  SELECT event, next_event, count(*) AS n FROM (
    SELECT event, lead(event) OVER (PARTITION BY visitorid ORDER BY seq) AS next_event FROM ordered_events
  ) WHERE next_event IS NOT NULL GROUP BY 1, 2
),
froms AS (SELECT event, sum(n) AS total FROM pairs GROUP BY event),
tos AS (SELECT DISTINCT next_event FROM pairs)
SELECT f.event, t.next_event, coalesce(p.n, 0) / f.total::DOUBLE AS probability
FROM froms f CROSS JOIN tos t LEFT JOIN pairs p ON p.event = f.event AND p.next_event = t.next_event
