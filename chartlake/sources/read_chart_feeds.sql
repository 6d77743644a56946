-- feed entries
SELECT doc_id, run_id, feed_order, chart_market, CAST(extracted_at AS TIMESTAMP) AS extracted_at, landed_at,
       CAST(len(entries) AS INTEGER) AS entry_count
FROM checked
