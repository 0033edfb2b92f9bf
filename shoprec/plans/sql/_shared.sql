-- define: events_clean
SELECT make_timestamp("timestamp" * 1000) AS event_ts,
       visitorid, itemid, event,
       CAST(CASE event WHEN 'view' THEN 1 WHEN 'addtocart' THEN 2 WHEN 'transaction' THEN 3 END AS INTEGER) AS event_type,
       transactionid
FROM shop_events
WHERE itemid IS NOT NULL;

-- define: props_all
SELECT "timestamp", itemid, property, value FROM item_props_part1
UNION ALL
SELECT "timestamp", itemid, property, value FROM item_props_part2;

-- define: latest_props
-- needs: props_all
SELECT itemid, property, value, make_timestamp("timestamp" * 1000) AS updated_at
FROM props_all
WHERE value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY itemid, property ORDER BY "timestamp" DESC, value DESC) = 1;

-- define: item_props
-- needs: latest_props
SELECT itemid,
       CASE WHEN regexp_full_match(trim(available), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(available) AS DOUBLE) END AS available,
       brand,
       CASE WHEN regexp_full_match(trim(categoryid), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_replace(trim(categoryid), '\.0+$', '') AS BIGINT) END AS categoryid,
       color, description,
       CASE WHEN regexp_full_match(trim(price), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(price) AS DOUBLE) END AS price,
       title
FROM (
  SELECT itemid,
         max(value) FILTER (WHERE property = 'available') AS available,
         max(value) FILTER (WHERE property = 'brand') AS brand,
         max(value) FILTER (WHERE property = 'categoryid') AS categoryid,
         max(value) FILTER (WHERE property = 'color') AS color,
         max(value) FILTER (WHERE property = 'description') AS description,
         max(value) FILTER (WHERE property = 'price') AS price,
         max(value) FILTER (WHERE property = 'title') AS title
  FROM latest_props GROUP BY itemid
);

-- define: tree_clean
SELECT DISTINCT categoryid, parentid,
       coalesce(CAST(parentid AS VARCHAR), 'root') || '/' || CAST(categoryid AS VARCHAR) AS category_path
FROM (
  SELECT categoryid,
         CASE WHEN regexp_full_match(trim(parentid), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_replace(trim(parentid), '\.0+$', '') AS BIGINT) END AS parentid
  FROM category_tree
);

-- define: item_bands
-- needs: item_props
SELECT itemid, price,
       CASE WHEN price IS NULL OR price <= 0 THEN NULL
            WHEN price <= 10 THEN 1 WHEN price <= 50 THEN 2 WHEN price <= 100 THEN 3 WHEN price <= 500 THEN 4 ELSE 5 END AS band
FROM item_props;

-- define: ref_time
-- needs: events_clean
SELECT max(event_ts) AS ref, epoch_us(max(event_ts)) AS ref_us FROM events_clean;

-- define: interactions
-- needs: events_clean, ref_time
SELECT visitorid, itemid,
       coalesce(sum(coalesce(event_type, 0) * exp(-ln(2) * ((r.ref_us - epoch_us(event_ts)) / 86400000000.0) / 30.0)), 0.0) AS interaction_value,
       max(event_ts) AS last_timestamp
FROM events_clean, ref_time r
GROUP BY visitorid, itemid;

-- define: ordered_events
-- needs: events_clean
SELECT visitorid, itemid, event, event_ts, event_type,
       row_number() OVER (PARTITION BY visitorid ORDER BY event_ts, itemid, event) AS seq
FROM events_clean;

-- define: sessions
-- needs: ordered_events
SELECT visitorid, itemid, event, event_ts, event_type, seq,
       sum(CASE WHEN prev_ts IS NULL OR epoch_us(event_ts) - epoch_us(prev_ts) > 1800000000 THEN 1 ELSE 0 END)
         OVER (PARTITION BY visitorid ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_id
FROM (SELECT *, lag(event_ts) OVER (PARTITION BY visitorid ORDER BY seq) AS prev_ts FROM ordered_events);

-- define: session_feats
-- needs: sessions
SELECT visitorid, session_id,
       count(*) AS session_events,
       (epoch_us(max(event_ts)) - epoch_us(min(event_ts))) / 1000000.0 AS session_duration,
       count(DISTINCT itemid) AS session_unique_items,
       count(*) FILTER (WHERE event_type = 3) AS session_purchases
FROM sessions GROUP BY visitorid, session_id;

-- define: user_cat_counts
-- needs: events_clean, item_props
SELECT e.visitorid, p.categoryid, count(*) AS events
FROM events_clean e JOIN item_props p ON e.itemid = p.itemid
WHERE p.categoryid IS NOT NULL
GROUP BY e.visitorid, p.categoryid;

-- define: u_activity
-- needs: events_clean
SELECT visitorid, count(*) AS total_events, min(event_ts) AS first_activity, max(event_ts) AS last_activity,
       count(DISTINCT itemid) AS unique_items_viewed, count(*) FILTER (WHERE event_type = 3) AS total_purchases,
       (epoch_us(max(event_ts)) - epoch_us(min(event_ts))) / 86400000000.0 AS activity_duration_days
FROM events_clean GROUP BY visitorid;

-- define: u_funnel
-- needs: events_clean
SELECT visitorid,
       count(*) FILTER (WHERE event_type = 1) AS event_view_count,
       count(*) FILTER (WHERE event_type = 2) AS event_addtocart_count,
       count(*) FILTER (WHERE event_type = 3) AS event_transaction_count,
       (count(*) FILTER (WHERE event_type = 2)) / greatest(count(*) FILTER (WHERE event_type = 1), 1)::DOUBLE AS view_to_cart_rate,
       (count(*) FILTER (WHERE event_type = 3)) / greatest(count(*) FILTER (WHERE event_type = 2), 1)::DOUBLE AS cart_to_purchase_rate
FROM events_clean GROUP BY visitorid;

-- define: u_windows
-- needs: events_clean, ref_time
SELECT visitorid,
       CASE WHEN count(*) FILTER (WHERE d1) > 0 THEN count(*) FILTER (WHERE d1) END AS user_1d_events,
       CASE WHEN count(*) FILTER (WHERE d1) > 0 THEN count(DISTINCT itemid) FILTER (WHERE d1) END AS user_1d_unique_items,
       CASE WHEN count(*) FILTER (WHERE d1) > 0 THEN count(*) FILTER (WHERE d1 AND event_type = 3) END AS user_1d_purchases,
       CASE WHEN count(*) FILTER (WHERE d7) > 0 THEN count(*) FILTER (WHERE d7) END AS user_7d_events,
       CASE WHEN count(*) FILTER (WHERE d7) > 0 THEN count(DISTINCT itemid) FILTER (WHERE d7) END AS user_7d_unique_items,
       CASE WHEN count(*) FILTER (WHERE d7) > 0 THEN count(*) FILTER (WHERE d7 AND event_type = 3) END AS user_7d_purchases,
       CASE WHEN count(*) FILTER (WHERE d30) > 0 THEN count(*) FILTER (WHERE d30) END AS user_30d_events,
       CASE WHEN count(*) FILTER (WHERE d30) > 0 THEN count(DISTINCT itemid) FILTER (WHERE d30) END AS user_30d_unique_items,
       CASE WHEN count(*) FILTER (WHERE d30) > 0 THEN count(*) FILTER (WHERE d30 AND event_type = 3) END AS user_30d_purchases
FROM (
  SELECT e.*, epoch_us(event_ts) >= r.ref_us - 86400000000 AS d1,
         epoch_us(event_ts) >= r.ref_us - 7 * 86400000000 AS d7,
         epoch_us(event_ts) >= r.ref_us - 30 * 86400000000 AS d30
  FROM events_clean e, ref_time r
) GROUP BY visitorid;

-- define: u_session_stats
-- needs: session_feats
SELECT visitorid,
       avg(session_events) AS avg_session_events, stddev_samp(session_events) AS std_session_events, max(session_events) AS max_session_events,
       avg(session_duration) AS avg_session_duration, stddev_samp(session_duration) AS std_session_duration, max(session_duration) AS max_session_duration,
       avg(session_unique_items) AS avg_session_items, stddev_samp(session_unique_items) AS std_session_items, max(session_unique_items) AS max_session_items,
       avg(session_purchases) AS avg_session_purchases
FROM session_feats GROUP BY visitorid;

-- define: u_price
-- needs: events_clean, item_bands
SELECT s.visitorid, s.avg_price_viewed, s.std_price_viewed, s.max_price_viewed, s.min_price_viewed,
       CASE m.band WHEN 1 THEN 'very_low' WHEN 2 THEN 'low' WHEN 3 THEN 'medium' WHEN 4 THEN 'high' WHEN 5 THEN 'very_high' END AS preferred_price_range
FROM (
  SELECT e.visitorid, avg(b.price) AS avg_price_viewed, stddev_samp(b.price) AS std_price_viewed,
         max(b.price) AS max_price_viewed, min(b.price) AS min_price_viewed
  FROM events_clean e LEFT JOIN item_bands b ON e.itemid = b.itemid GROUP BY e.visitorid
) s
LEFT JOIN (
  SELECT visitorid, band FROM (
    SELECT e.visitorid, b.band, count(*) AS c FROM events_clean e JOIN item_bands b ON e.itemid = b.itemid
    WHERE b.band IS NOT NULL GROUP BY 1, 2
  ) QUALIFY row_number() OVER (PARTITION BY visitorid ORDER BY c DESC, band ASC) = 1
) m ON m.visitorid = s.visitorid;

-- define: u_diversity
-- needs: user_cat_counts
SELECT visitorid,
       -sum((p + 1e-10) * ln(p + 1e-10)) - ((SELECT count(DISTINCT categoryid) FROM user_cat_counts) - count(*)) * 1e-10 * ln(1e-10) AS category_diversity
FROM (SELECT visitorid, events / sum(events) OVER (PARTITION BY visitorid) AS p FROM user_cat_counts)
GROUP BY visitorid;

-- define: user_features
-- needs: u_activity, u_funnel, u_windows, u_session_stats, u_price, u_diversity
SELECT a.visitorid, a.total_events, a.first_activity, a.last_activity, a.unique_items_viewed, a.total_purchases,
       a.activity_duration_days, f.event_view_count, f.event_addtocart_count, f.event_transaction_count,
       f.view_to_cart_rate, f.cart_to_purchase_rate,
       w.user_1d_events, w.user_1d_unique_items, w.user_1d_purchases, w.user_7d_events, w.user_7d_unique_items,
       w.user_7d_purchases, w.user_30d_events, w.user_30d_unique_items, w.user_30d_purchases,
       s.avg_session_events, s.std_session_events, s.max_session_events, s.avg_session_duration, s.std_session_duration,
       s.max_session_duration, s.avg_session_items, s.std_session_items, s.max_session_items, s.avg_session_purchases,
       p.avg_price_viewed, p.std_price_viewed, p.max_price_viewed, p.min_price_viewed, p.preferred_price_range,
       d.category_diversity
FROM u_activity a
LEFT JOIN u_funnel f USING (visitorid)
LEFT JOIN u_windows w USING (visitorid)
LEFT JOIN u_session_stats s USING (visitorid)
LEFT JOIN u_price p USING (visitorid)
LEFT JOIN u_diversity d USING (visitorid);

-- define: i_activity
-- needs: events_clean
SELECT itemid, count(*) AS total_interactions, count(DISTINCT visitorid) AS unique_visitors,
       count(*) FILTER (WHERE event_type = 3) AS total_purchases,
       (count(*) FILTER (WHERE event_type = 2)) / greatest(count(*) FILTER (WHERE event_type = 1), 1)::DOUBLE AS view_to_cart_rate,
       (count(*) FILTER (WHERE event_type = 3)) / greatest(count(*) FILTER (WHERE event_type = 2), 1)::DOUBLE AS cart_to_purchase_rate
FROM events_clean GROUP BY itemid;

-- define: i_windows
-- needs: events_clean, ref_time
SELECT itemid,
       CASE WHEN count(*) FILTER (WHERE d1) > 0 THEN count(*) FILTER (WHERE d1) END AS item_1d_views,
       CASE WHEN count(*) FILTER (WHERE d1) > 0 THEN count(*) FILTER (WHERE d1 AND event_type = 3) END AS item_1d_purchases,
       CASE WHEN count(*) FILTER (WHERE d7) > 0 THEN count(*) FILTER (WHERE d7) END AS item_7d_views,
       CASE WHEN count(*) FILTER (WHERE d7) > 0 THEN count(*) FILTER (WHERE d7 AND event_type = 3) END AS item_7d_purchases,
       CASE WHEN count(*) FILTER (WHERE d30) > 0 THEN count(*) FILTER (WHERE d30) END AS item_30d_views,
       CASE WHEN count(*) FILTER (WHERE d30) > 0 THEN count(*) FILTER (WHERE d30 AND event_type = 3) END AS item_30d_purchases
FROM (
  SELECT e.*, epoch_us(event_ts) >= r.ref_us - 86400000000 AS d1,
         epoch_us(event_ts) >= r.ref_us - 7 * 86400000000 AS d7,
         epoch_us(event_ts) >= r.ref_us - 30 * 86400000000 AS d30
  FROM events_clean e, ref_time r
) GROUP BY itemid;

-- define: i_zscore
-- needs: item_props
SELECT p.itemid, p.categoryid, p.price, s.category_mean_price, s.category_std_price,
       CASE WHEN p.price IS NOT NULL AND s.category_std_price IS NOT NULL
            THEN (p.price - s.category_mean_price) / greatest(s.category_std_price, 0.000001) END AS price_vs_category
FROM item_props p
LEFT JOIN (
  SELECT categoryid, avg(price) AS category_mean_price, stddev_samp(price) AS category_std_price
  FROM item_props WHERE categoryid IS NOT NULL GROUP BY categoryid
) s ON p.categoryid = s.categoryid;

-- define: item_features
-- needs: i_activity, item_props, i_windows, item_bands, i_zscore, tree_clean
SELECT a.itemid, a.total_interactions, a.unique_visitors, a.total_purchases, a.view_to_cart_rate, a.cart_to_purchase_rate,
       CAST(0.4 * a.total_interactions + 0.3 * a.unique_visitors + 0.3 * a.total_purchases AS DOUBLE) AS popularity_score,
       p.available, p.brand, p.categoryid, p.color, p.description, p.price, p.title,
       w.item_1d_views, w.item_1d_purchases, w.item_7d_views, w.item_7d_purchases, w.item_30d_views, w.item_30d_purchases,
       CASE b.band WHEN 1 THEN 'very_low' WHEN 2 THEN 'low' WHEN 3 THEN 'medium' WHEN 4 THEN 'high' WHEN 5 THEN 'very_high' END AS price_bucket,
       z.price_vs_category,
       t.category_path
FROM i_activity a
LEFT JOIN item_props p USING (itemid)
LEFT JOIN i_windows w USING (itemid)
LEFT JOIN item_bands b USING (itemid)
LEFT JOIN i_zscore z USING (itemid)
LEFT JOIN (SELECT categoryid, min(category_path) AS category_path FROM tree_clean GROUP BY categoryid) t
  ON t.categoryid = p.categoryid;

-- define: als_scores
SELECT u.visitorid, i.itemid,
       list_inner_product(CAST(u.factors AS DOUBLE[]), CAST(i.factors AS DOUBLE[])) AS als_score
FROM user_factors u CROSS JOIN item_factors i;

-- define: top100
-- needs: als_scores
SELECT visitorid, CAST(rank AS INTEGER) AS rank, itemid, als_score FROM (
  SELECT *, row_number() OVER (PARTITION BY visitorid ORDER BY als_score DESC, itemid ASC) AS rank FROM als_scores
) WHERE rank <= 100;

-- define: labelled
-- needs: top100, interactions
SELECT t.visitorid, t.itemid, t.als_score, coalesce(m.interaction_value, 0.0) AS actual_score, t.rank,
       coalesce(m.last_timestamp, (SELECT min(last_timestamp) FROM interactions)) AS candidate_ts
FROM top100 t LEFT JOIN interactions m ON m.visitorid = t.visitorid AND m.itemid = t.itemid;

-- define: split_rows
-- needs: labelled
WITH ordered AS (
  SELECT epoch_us(candidate_ts) AS us, row_number() OVER (ORDER BY candidate_ts) - 1 AS pos FROM labelled
),
params AS (
  SELECT (4 * (count(*) - 1)) // 5 AS lo, (4 * (count(*) - 1)) % 5 AS rem FROM labelled
),
cut AS (
  SELECT make_timestamp(
           (SELECT us FROM ordered, params WHERE pos = lo)
           + (((SELECT us FROM ordered, params WHERE pos = lo + CASE WHEN rem > 0 THEN 1 ELSE 0 END)
               - (SELECT us FROM ordered, params WHERE pos = lo)) * (SELECT rem FROM params)) // 5
         ) AS cut
)
SELECT l.visitorid, l.itemid, l.als_score, l.actual_score, l.candidate_ts, c.cut, l.candidate_ts > c.cut AS is_validation, l.rank
FROM labelled l, cut c;

-- define: als_q
-- needs: split_rows
WITH r AS (
  SELECT abs(actual_score - als_score) AS residual, row_number() OVER (ORDER BY abs(actual_score - als_score)) AS pos
  FROM split_rows WHERE is_validation
),
n AS (SELECT count(*) AS n, ((count(*) + 1) * 9 + 9) // 10 AS q_rank FROM r)
SELECT 0.1 AS alpha, n.n AS n_calibration, n.q_rank,
       CASE WHEN n.q_rank > n.n THEN CAST('inf' AS DOUBLE) ELSE (SELECT residual FROM r WHERE pos = n.q_rank) END AS q
FROM n;

-- define: resolved
-- needs: events_clean
SELECT request_id, ts, visitorid,
       visitorid IS NOT NULL AND visitorid IN (SELECT visitorid FROM events_clean) AS found,
       CAST(coalesce(n_items, 10) AS INTEGER) AS n_items,
       coalesce(include_metadata, false) AS include_metadata,
       CAST(coalesce(min_confidence, 0.0) AS DOUBLE) AS min_confidence
FROM (
  SELECT request_id, any_value(ts) AS ts, any_value(n_items) AS n_items, any_value(include_metadata) AS include_metadata,
         any_value(min_confidence) AS min_confidence,
         any_value(CASE WHEN regexp_full_match(trim(user_id), '[0-9]+') THEN TRY_CAST(trim(user_id) AS BIGINT) END) AS visitorid
  FROM request_log GROUP BY request_id
);

-- define: ranked_all
-- needs: als_scores
SELECT visitorid, itemid, als_score,
       row_number() OVER (PARTITION BY visitorid ORDER BY als_score DESC, itemid ASC) AS als_rank
FROM als_scores;

-- define: cand_list
-- needs: resolved, ranked_all
SELECT q.request_id, q.visitorid, r.itemid, r.als_rank, r.als_score
FROM resolved q JOIN ranked_all r ON r.visitorid = q.visitorid
WHERE q.found AND r.als_rank <= CASE WHEN q.n_items > 0 THEN least(2 * q.n_items, 100) ELSE 0 END;

-- define: req_cands
-- needs: cand_list, events_clean
SELECT request_id, itemid, CAST(als_rank AS INTEGER) AS als_rank, als_score FROM cand_list
WHERE itemid IN (SELECT itemid FROM events_clean);

-- define: confident
-- needs: req_cands, als_q, resolved
SELECT request_id, CAST(rank AS INTEGER) AS rank, itemid, score, confidence_lower, confidence_upper FROM (
  SELECT c.request_id, c.itemid, c.als_score AS score, c.als_score - q.q AS confidence_lower, c.als_score + q.q AS confidence_upper,
         r.n_items,
         row_number() OVER (PARTITION BY c.request_id ORDER BY c.als_score DESC, c.itemid ASC) AS rank
  FROM req_cands c JOIN resolved r USING (request_id), als_q q
  WHERE (c.als_score + q.q) - (c.als_score - q.q) <= 1 - r.min_confidence
) WHERE rank <= n_items;

-- define: served_once
SELECT request_id, rank, any_value(ts) AS ts, any_value(user_id) AS user_id, any_value(model_version) AS model_version,
       any_value(item_id) AS item_id, any_value(score) AS score,
       any_value(confidence_lower) AS confidence_lower, any_value(confidence_upper) AS confidence_upper,
       any_value(CASE WHEN regexp_full_match(trim(user_id), '[0-9]+') THEN TRY_CAST(trim(user_id) AS BIGINT) END) AS visitorid,
       any_value(CASE WHEN regexp_full_match(trim(item_id), '[0-9]+') THEN TRY_CAST(trim(item_id) AS BIGINT) END) AS itemid
FROM served_recs GROUP BY request_id, rank;

-- define: served_actuals
-- needs: served_once, events_clean
SELECT s.*,
       CAST(coalesce((SELECT max(coalesce(e.event_type, 0)) FROM events_clean e
                      WHERE e.visitorid = s.visitorid AND e.itemid = s.itemid
                        AND epoch_us(e.event_ts) >= epoch_us(s.ts) AND epoch_us(e.event_ts) < epoch_us(s.ts) + 86400000000), 0) AS DOUBLE) AS actual,
       EXISTS (SELECT 1 FROM events_clean e WHERE e.visitorid = s.visitorid AND e.itemid = s.itemid
                 AND epoch_us(e.event_ts) >= epoch_us(s.ts) AND epoch_us(e.event_ts) < epoch_us(s.ts) + 86400000000) AS clicked,
       EXISTS (SELECT 1 FROM events_clean e WHERE e.visitorid = s.visitorid AND e.itemid = s.itemid AND e.event_type = 3
                 AND epoch_us(e.event_ts) >= epoch_us(s.ts) AND epoch_us(e.event_ts) < epoch_us(s.ts) + 86400000000) AS converted
FROM served_once s;

-- define: drift_samples
-- needs: events_clean
WITH per AS (
  SELECT CASE WHEN event_ts < TIMESTAMP '2026-08-01 00:00:00' THEN 'baseline' ELSE 'current' END AS period, visitorid,
         CAST(count(*) AS DOUBLE) AS total_events,
         CAST(count(DISTINCT itemid) AS DOUBLE) AS unique_items_viewed,
         CAST(count(*) FILTER (WHERE event_type = 3) AS DOUBLE) AS total_purchases,
         (epoch_us(max(event_ts)) - epoch_us(min(event_ts))) / 86400000000.0 AS activity_duration_days,
         (count(*) FILTER (WHERE event_type = 2)) / greatest(count(*) FILTER (WHERE event_type = 1), 1)::DOUBLE AS view_to_cart_rate,
         (count(*) FILTER (WHERE event_type = 3)) / greatest(count(*) FILTER (WHERE event_type = 2), 1)::DOUBLE AS cart_to_purchase_rate
  FROM events_clean GROUP BY 1, 2
)
SELECT period, feature, value FROM per
UNPIVOT (value FOR feature IN (total_events, unique_items_viewed, total_purchases, activity_duration_days, view_to_cart_rate, cart_to_purchase_rate));

-- define: ks
-- needs: drift_samples
WITH c AS (
  SELECT feature, value, count(*) FILTER (WHERE period = 'baseline') AS c1, count(*) FILTER (WHERE period = 'current') AS c2
  FROM drift_samples GROUP BY feature, value
),
cum AS (
  SELECT feature,
         sum(c1) OVER (PARTITION BY feature ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS k1,
         sum(c2) OVER (PARTITION BY feature ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS k2,
         sum(c1) OVER (PARTITION BY feature) AS n1, sum(c2) OVER (PARTITION BY feature) AS n2
  FROM c
),
d AS (SELECT feature, any_value(n1) AS n1, any_value(n2) AS n2, max(abs(k1 / n1 - k2 / n2)) AS d FROM cum GROUP BY feature HAVING any_value(n1) > 0 AND any_value(n2) > 0),
t AS (SELECT *, d * sqrt(n1 * n2 / (n1 + n2)) AS t FROM d)
SELECT feature, CAST(n1 AS BIGINT) AS n_baseline, CAST(n2 AS BIGINT) AS n_current, d AS ks_statistic,
       CASE WHEN t < 0.2 THEN 1.0
            ELSE least(greatest(2 * (SELECT sum(CASE WHEN j % 2 = 1 THEN 1.0 ELSE -1.0 END * exp(-2.0 * j * j * t * t)) FROM range(1, 101) r(j)), 0.0), 1.0) END AS p_value
FROM t;

-- define: records
SELECT log,
       TRY_CAST(json_extract_string(line, '$.timestamp') AS TIMESTAMP) AS record_ts,
       CASE WHEN log = 'performance' THEN json_extract_string(line, '$.model_version') END AS model_version,
       CASE WHEN log = 'performance' THEN TRY_CAST(json_extract(line, '$.ndcg') AS DOUBLE) END AS ndcg,
       CASE WHEN log = 'performance' THEN TRY_CAST(json_extract(line, '$.uncertainty_metrics.avg_confidence_interval') AS DOUBLE) END AS avg_confidence_interval,
       CASE WHEN log = 'performance' THEN TRY_CAST(json_extract(line, '$.uncertainty_metrics.coverage') AS DOUBLE) END AS coverage,
       CASE WHEN log = 'drift' THEN TRY_CAST(json_extract(line, '$.drift_detected') AS BOOLEAN) END AS drift_detected,
       CASE WHEN log = 'drift' THEN CAST(coalesce(len(json_keys(line, '$.drift_metrics')), 0) AS INTEGER) END AS drift_features,
       CASE WHEN log = 'drift' THEN coalesce(list_bool_or(list_transform(
            map_values(TRY_CAST(json_extract(line, '$.drift_metrics') AS MAP(VARCHAR, STRUCT(ks_statistic DOUBLE, p_value DOUBLE, mean_difference DOUBLE, std_difference DOUBLE)))),
            lambda e: e.p_value < 0.05)), false) END AS drifted
FROM (SELECT DISTINCT written_at, log, line FROM monitor_log)
WHERE json_valid(line) AND json_type(line) = 'OBJECT';

-- define: recent
-- needs: records
SELECT * FROM records WHERE record_ts >= (SELECT max(record_ts) FROM records) - INTERVAL 7 DAY;

-- define: decision
-- needs: recent, records
SELECT (SELECT max(record_ts) FROM records) AS as_of,
       count(*) FILTER (WHERE log = 'performance') AS n_performance,
       count(*) FILTER (WHERE log = 'drift') AS n_drift,
       arg_min(ndcg, record_ts) FILTER (WHERE log = 'performance' AND ndcg IS NOT NULL) AS first_ndcg,
       arg_max(ndcg, record_ts) FILTER (WHERE log = 'performance' AND ndcg IS NOT NULL) AS last_ndcg,
       CASE WHEN arg_min(ndcg, record_ts) FILTER (WHERE log = 'performance' AND ndcg IS NOT NULL) <> 0 THEN
         (arg_min(ndcg, record_ts) FILTER (WHERE log = 'performance' AND ndcg IS NOT NULL) - arg_max(ndcg, record_ts) FILTER (WHERE log = 'performance' AND ndcg IS NOT NULL))
         / arg_min(ndcg, record_ts) FILTER (WHERE log = 'performance' AND ndcg IS NOT NULL) END AS degradation,
       arg_max(drifted, record_ts) FILTER (WHERE log = 'drift') AS latest_drift_detected
FROM recent;

-- define: posts_parsed
SELECT arrival_ts, body,
       json_valid(body) AND json_type(body) = 'OBJECT' AS is_object,
       json_extract_string(body, '$.user_id') AS user_id,
       json_extract_string(body, '$.item_id') AS item_id,
       json_extract_string(body, '$.event_type') AS event_type,
       json_extract_string(body, '$.timestamp') AS ts_text,
       TRY_CAST(json_extract(body, '$.metadata') AS MAP(VARCHAR, VARCHAR)) AS metadata
FROM event_posts;

-- define: accepted
-- needs: posts_parsed
SELECT user_id || '_' || ts_text AS event_id, user_id, item_id, event_type, ts_text AS "timestamp",
       TRY_CAST(ts_text AS TIMESTAMPTZ) AS event_ts, left(ts_text, 10) AS event_date,
       min(arrival_ts) AS arrival_ts, first(metadata ORDER BY arrival_ts) AS metadata
FROM posts_parsed
WHERE is_object AND user_id IS NOT NULL AND item_id IS NOT NULL AND event_type IS NOT NULL AND ts_text IS NOT NULL
  AND regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
GROUP BY user_id, item_id, event_type, ts_text;

-- define: requests_once
SELECT request_id, any_value(ts) AS ts, any_value(user_id) AS user_id, any_value(status) AS status,
       any_value(latency_ms) AS latency_ms
FROM request_log GROUP BY request_id;
