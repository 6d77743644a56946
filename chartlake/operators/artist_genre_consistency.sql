SELECT chart_market, count(*)::BIGINT AS track_rows,
       count(*) FILTER (WHERE artist_genre IS NULL)::BIGINT AS unmatched,
       count(*) FILTER (WHERE artist_genre IS NOT NULL AND track_genre IS NOT NULL AND artist_genre <> track_genre)::BIGINT AS mismatched
FROM track_facts GROUP BY chart_market
