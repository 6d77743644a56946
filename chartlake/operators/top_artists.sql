SELECT artist_name, tracks FROM (
  SELECT artist_name, count(track_name)::BIGINT AS tracks
  FROM track_facts WHERE artist_name IS NOT NULL GROUP BY artist_name
  ORDER BY tracks DESC, artist_name ASC LIMIT 15
) ORDER BY tracks ASC, artist_name DESC
