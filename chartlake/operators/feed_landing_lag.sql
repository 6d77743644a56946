WITH d AS (
  SELECT DISTINCT doc_id, split_part(source_url, '/', 4) AS m,
         CAST(trunc(epoch_us(landed_at - CAST(extracted_at AS TIMESTAMP)) / 1000000) AS BIGINT) AS lag
  FROM chart_feeds
)
SELECT nullif(m, '') AS chart_market, count(*)::BIGINT AS documents,
       count(*) FILTER (WHERE lag > 86400)::BIGINT AS late_documents, max(lag)::BIGINT AS max_lag_seconds
FROM d GROUP BY 1
