WITH ages AS (SELECT days_since_release AS x FROM track_facts WHERE days_since_release IS NOT NULL),
bounds AS (SELECT min(x) AS lo, (max(x) - min(x)) // 20 + 1 AS width FROM ages)
SELECT (lo + ((x - lo) // width) * width)::INTEGER AS bin_start,
       (lo + ((x - lo) // width) * width + width)::INTEGER AS bin_end,
       count(*)::BIGINT AS tracks
FROM ages, bounds GROUP BY 1, 2 ORDER BY 1
