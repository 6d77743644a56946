-- feed entries
, charts AS (
  SELECT doc_id, chart_market, CAST(extracted_at AS TIMESTAMP) AS chart_date,
         row_number() OVER (PARTITION BY chart_market ORDER BY CAST(extracted_at AS TIMESTAMP), doc_id) AS number,
         count(*) OVER (PARTITION BY chart_market) AS latest
  FROM valid
), ranks AS (
  SELECT c.*, track_id, rank, number - row_number() OVER (PARTITION BY chart_market, track_id ORDER BY number) AS stay
  FROM charts c JOIN (SELECT doc_id, track_id, min(position) + 1 AS rank FROM entries WHERE track_id IS NOT NULL GROUP BY ALL) USING (doc_id))
SELECT chart_market, track_id, CAST(row_number() OVER (PARTITION BY chart_market, track_id ORDER BY stay) AS INTEGER) AS spell,
       min(chart_date) AS first_chart, max(chart_date) AS last_chart, count(*) AS charts, CAST(min(rank) AS INTEGER) AS peak_rank,
       max(number) = max(latest) AS ongoing
FROM ranks GROUP BY chart_market, track_id, stay
