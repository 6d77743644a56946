WITH ranked AS (
  SELECT chart_market, track_genre, tracks,
         row_number() OVER (PARTITION BY chart_market ORDER BY tracks DESC, track_genre ASC) AS rn
  FROM (
    SELECT chart_market, track_genre, count(track_name)::BIGINT AS tracks
    FROM track_facts WHERE chart_market IS NOT NULL AND track_genre IS NOT NULL
    GROUP BY chart_market, track_genre
  )
)
SELECT chart_market, track_genre, tracks,
       CASE WHEN sum(tracks) OVER (PARTITION BY chart_market) = 0 THEN NULL
            ELSE tracks / sum(tracks) OVER (PARTITION BY chart_market) END::DOUBLE AS share
FROM ranked WHERE rn <= 10
