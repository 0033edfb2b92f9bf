-- needs: resolved, ranked_all
SELECT q.request_id, CAST(r.als_rank AS INTEGER) AS rank, r.itemid, r.als_score AS score,
       greatest(r.als_score - 0.1, 0.0) AS confidence_lower, least(r.als_score + 0.1, 1.0) AS confidence_upper
FROM resolved q JOIN ranked_all r ON r.visitorid = q.visitorid
WHERE q.found AND r.als_rank <= CASE WHEN q.n_items > 0 THEN q.n_items ELSE 0 END
