SELECT chart_market, track_genre, count(track_name)::BIGINT AS tracks
FROM track_facts WHERE chart_market IS NOT NULL AND track_genre IS NOT NULL
GROUP BY chart_market, track_genre
ORDER BY tracks DESC, chart_market ASC, track_genre ASC LIMIT 20
