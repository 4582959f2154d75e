-- Each month's rows from its latest-landed file.
WITH files AS (
  SELECT month, source_file, max(landed_at) AS landed FROM chart_entries GROUP BY month, source_file
), winners AS (
  SELECT month, arg_max(source_file, (landed, source_file)) AS source_file FROM files GROUP BY month
), latest AS (
  SELECT DISTINCT c.month, c.position, c.artist, c.song, c.indicative_revenue, c.us, c.uk, c.de, c.fr, c.ca, c.au, c.source_file
  FROM chart_entries c JOIN winners w ON c.month = w.month AND c.source_file = w.source_file
)
SELECT * FROM latest
