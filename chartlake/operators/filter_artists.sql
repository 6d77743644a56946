SELECT * FROM artist_facts WHERE chart_market = 'gb'
