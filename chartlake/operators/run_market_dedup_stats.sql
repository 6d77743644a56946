-- feed entries
, firsts AS (
  SELECT run_id, chart_market,
         row_number() OVER (PARTITION BY run_id, track_id ORDER BY feed_order, position) = 1 AS is_first
  FROM entries
)
SELECT v.run_id, v.chart_market,
       coalesce(s.entries, 0)::BIGINT AS entries, coalesce(s.kept, 0)::BIGINT AS kept,
       (coalesce(s.entries, 0) - coalesce(s.kept, 0))::BIGINT AS repeats
FROM (SELECT DISTINCT run_id, chart_market FROM valid) v
LEFT JOIN (SELECT run_id, chart_market, count(*) AS entries, count(*) FILTER (WHERE is_first) AS kept
           FROM firsts GROUP BY run_id, chart_market) s
  ON v.run_id = s.run_id AND v.chart_market IS NOT DISTINCT FROM s.chart_market
