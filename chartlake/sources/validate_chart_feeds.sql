-- feed entries
SELECT doc_id, run_id, reason FROM checked WHERE reason IS NOT NULL
