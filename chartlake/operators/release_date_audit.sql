WITH r AS (
  SELECT chart_market, left(coalesce(release_date, ''), 10) AS d, CAST(CAST(extracted_at AS TIMESTAMP) AS DATE) AS as_of
  FROM raw_tracks
), v AS (
  SELECT chart_market, d, as_of,
         CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(d AS DATE) END AS dt
  FROM r
)
SELECT chart_market, count(*)::BIGINT AS total_rows,
       count(*) FILTER (WHERE d = '')::BIGINT AS empty,
       count(*) FILTER (WHERE d <> '' AND dt IS NULL)::BIGINT AS unparseable,
       count(*) FILTER (WHERE dt > as_of)::BIGINT AS future,
       count(*) FILTER (WHERE dt <= as_of)::BIGINT AS dated
FROM v GROUP BY chart_market
