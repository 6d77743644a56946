SELECT chart_market, artist_name, tracks, rank FROM (
  SELECT chart_market, artist_name, tracks,
         row_number() OVER (PARTITION BY chart_market ORDER BY tracks DESC, artist_name ASC)::INTEGER AS rank
  FROM (
    SELECT chart_market, artist_name, count(track_name)::BIGINT AS tracks
    FROM track_facts WHERE chart_market IS NOT NULL AND artist_name IS NOT NULL
    GROUP BY chart_market, artist_name
  )
) WHERE rank <= 15
