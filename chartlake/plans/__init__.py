"""Jobs that chain operators and write tables, and the query catalogue."""
