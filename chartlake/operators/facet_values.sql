SELECT facet, value FROM (
  SELECT DISTINCT 'chart_market' AS facet, chart_market AS value FROM track_facts WHERE chart_market IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'track_genre', track_genre FROM track_facts WHERE track_genre IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'release_category', release_category FROM track_facts WHERE release_category IS NOT NULL
) ORDER BY facet, value
