WITH top AS (
  SELECT track_genre, count(track_name)::BIGINT AS tracks
  FROM track_facts WHERE track_genre IS NOT NULL GROUP BY track_genre
  ORDER BY tracks DESC, track_genre ASC LIMIT 10
)
SELECT track_genre, tracks,
       CASE WHEN sum(tracks) OVER () = 0 THEN NULL ELSE tracks / sum(tracks) OVER () END::DOUBLE AS share
FROM top ORDER BY tracks DESC, track_genre ASC
