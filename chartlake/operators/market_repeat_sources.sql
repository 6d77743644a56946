-- feed entries
SELECT chart_market, first_market, count(*)::BIGINT AS repeats FROM (
  SELECT chart_market,
         first_value(chart_market) OVER (PARTITION BY run_id, track_id ORDER BY feed_order, position, doc_id) AS first_market,
         row_number() OVER (PARTITION BY run_id, track_id ORDER BY feed_order, position, doc_id) AS rn
  FROM entries
) WHERE rn > 1 GROUP BY chart_market, first_market
