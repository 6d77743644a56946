SELECT trim(artist_name, ' ') AS artist_name, chart_market,
       count(DISTINCT artist_name)::BIGINT AS spellings, count(*)::BIGINT AS raw_rows
FROM raw_artists WHERE artist_name IS NOT NULL
GROUP BY trim(artist_name, ' '), chart_market HAVING count(DISTINCT artist_name) >= 2
