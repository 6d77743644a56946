SELECT track_id, chart_market, count(DISTINCT CAST(chart_date AS DATE))::BIGINT AS chart_days,
       count(*)::BIGINT AS appearances, min(chart_date) AS first_seen, max(chart_date) AS last_seen
FROM track_facts WHERE track_id IS NOT NULL AND chart_market IS NOT NULL
GROUP BY track_id, chart_market
