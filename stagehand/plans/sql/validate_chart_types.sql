-- Every chart field the chart table types would reject.
SELECT * FROM (
SELECT source_file, month, position, 'month' AS column_name, month AS raw_value, CASE WHEN length(month) > 10 THEN 'too_long' END AS reason FROM chart_entries
UNION ALL
SELECT source_file, month, position, 'position' AS column_name, position AS raw_value, CASE WHEN position IS NULL THEN NULL WHEN NOT regexp_full_match(position, '[+-]?\d+') THEN 'not_integer' WHEN TRY_CAST(position AS INTEGER) IS NULL THEN 'out_of_range' END AS reason FROM chart_entries
UNION ALL
SELECT source_file, month, position, 'artist' AS column_name, artist AS raw_value, CASE WHEN length(artist) > 100 THEN 'too_long' END AS reason FROM chart_entries
UNION ALL
SELECT source_file, month, position, 'song' AS column_name, song AS raw_value, CASE WHEN length(song) > 100 THEN 'too_long' END AS reason FROM chart_entries
UNION ALL
SELECT source_file, month, position, 'indicative_revenue' AS column_name, indicative_revenue AS raw_value, CASE WHEN indicative_revenue IS NULL THEN NULL WHEN NOT regexp_full_match(indicative_revenue, '[+-]?(\d+\.?\d*|\.\d+)') THEN 'not_decimal' WHEN TRY_CAST(indicative_revenue AS DECIMAL(38,18)) IS NULL THEN 'out_of_range' END AS reason FROM chart_entries
UNION ALL
SELECT source_file, month, position, 'us' AS column_name, us AS raw_value, CASE WHEN us IS NULL THEN NULL WHEN NOT regexp_full_match(us, '[+-]?\d+') THEN 'not_integer' WHEN TRY_CAST(us AS INTEGER) IS NULL THEN 'out_of_range' END AS reason FROM chart_entries
UNION ALL
SELECT source_file, month, position, 'uk' AS column_name, uk AS raw_value, CASE WHEN uk IS NULL THEN NULL WHEN NOT regexp_full_match(uk, '[+-]?\d+') THEN 'not_integer' WHEN TRY_CAST(uk AS INTEGER) IS NULL THEN 'out_of_range' END AS reason FROM chart_entries
UNION ALL
SELECT source_file, month, position, 'de' AS column_name, de AS raw_value, CASE WHEN de IS NULL THEN NULL WHEN NOT regexp_full_match(de, '[+-]?\d+') THEN 'not_integer' WHEN TRY_CAST(de AS INTEGER) IS NULL THEN 'out_of_range' END AS reason FROM chart_entries
UNION ALL
SELECT source_file, month, position, 'fr' AS column_name, fr AS raw_value, CASE WHEN fr IS NULL THEN NULL WHEN NOT regexp_full_match(fr, '[+-]?\d+') THEN 'not_integer' WHEN TRY_CAST(fr AS INTEGER) IS NULL THEN 'out_of_range' END AS reason FROM chart_entries
UNION ALL
SELECT source_file, month, position, 'ca' AS column_name, ca AS raw_value, CASE WHEN ca IS NULL THEN NULL WHEN NOT regexp_full_match(ca, '[+-]?\d+') THEN 'not_integer' WHEN TRY_CAST(ca AS INTEGER) IS NULL THEN 'out_of_range' END AS reason FROM chart_entries
UNION ALL
SELECT source_file, month, position, 'au' AS column_name, au AS raw_value, CASE WHEN au IS NULL THEN NULL WHEN NOT regexp_full_match(au, '[+-]?\d+') THEN 'not_integer' WHEN TRY_CAST(au AS INTEGER) IS NULL THEN 'out_of_range' END AS reason FROM chart_entries
) WHERE reason IS NOT NULL
