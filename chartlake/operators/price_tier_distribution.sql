SELECT price_tier, count(track_name)::BIGINT AS tracks
FROM track_facts WHERE price_tier IS NOT NULL GROUP BY price_tier
