-- feed entries
, debuts AS (
  SELECT track_id, chart_market, min(CAST(CAST(extracted_at AS TIMESTAMP) AS DATE)) AS day
  FROM entries WHERE track_id IS NOT NULL AND chart_market IS NOT NULL GROUP BY ALL)
SELECT a.chart_market AS leader, b.chart_market AS follower, count(*) AS tracks, median(b.day - a.day) AS median_days
FROM debuts a JOIN debuts b ON a.track_id = b.track_id AND a.day < b.day GROUP BY ALL
