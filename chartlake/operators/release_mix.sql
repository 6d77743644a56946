SELECT release_category, chart_market, count(track_name)::BIGINT AS tracks
FROM track_facts WHERE release_category IS NOT NULL AND chart_market IS NOT NULL
GROUP BY release_category, chart_market
