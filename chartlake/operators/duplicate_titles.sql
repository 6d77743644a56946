SELECT lower(regexp_replace(track_name, '^\s+|\s+$', '', 'g')) AS title_norm,
       lower(regexp_replace(artist_name, '^\s+|\s+$', '', 'g')) AS artist_norm,
       count(DISTINCT track_id)::BIGINT AS track_ids, count(*)::BIGINT AS rows
FROM track_facts
WHERE track_id IS NOT NULL AND track_name IS NOT NULL AND artist_name IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT track_id) >= 2
