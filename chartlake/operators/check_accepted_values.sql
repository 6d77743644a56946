SELECT chart_market, count(*)::BIGINT AS row_count FROM raw_tracks
WHERE chart_market IS NOT NULL AND chart_market NOT IN ('us', 'gb') GROUP BY chart_market
