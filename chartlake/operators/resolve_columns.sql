SELECT * FROM track_facts
