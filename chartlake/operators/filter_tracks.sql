SELECT * FROM track_facts WHERE chart_market = 'gb' AND track_genre = 'Pop'
