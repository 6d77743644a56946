WITH lines AS (
  SELECT file_id, line_no,
         regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1) AS raw
  FROM mart_csv_lines WHERE line_no > 1
), fields AS (
  SELECT file_id, line_no,
         list_transform(raw, lambda f: CASE
           WHEN f = '' THEN NULL
           WHEN f[1] = '"' THEN replace(f[2:len(f) - 1], '""', '"')
           ELSE f END) AS f
  FROM lines
)
SELECT file_id, line_no, f[1] AS track_id, f[2] AS track_name, f[3] AS artist_name, f[4] AS album_name,
       f[5] AS chart_market, f[6] AS track_genre, f[7] AS artist_genre, CAST(f[8] AS DOUBLE) AS price,
       f[9] AS price_tier, f[10] AS release_date, CAST(f[11] AS TIMESTAMP) AS chart_date,
       CAST(CAST(f[12] AS DOUBLE) AS INTEGER) AS days_since_release, f[13] AS release_category,
       CAST(f[14] AS TIMESTAMP) AS loaded_at
FROM fields
