WITH lf AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_id) AS k FROM landing_files) WHERE k = 1),
l AS (SELECT * EXCLUDE (k), (CASE WHEN regexp_full_match(year, '[0-9]{1,9}') AND regexp_full_match(month, '[0-9]{1,9}') AND regexp_full_match(day, '[0-9]{1,9}') THEN try_strptime(lpad(CAST(CAST(year AS INT) AS VARCHAR),4,'0') || '-' || lpad(CAST(CAST(month AS INT) AS VARCHAR),2,'0') || '-' || lpad(CAST(CAST(day AS INT) AS VARCHAR),2,'0'), '%Y-%m-%d')::DATE END) AS landing_date FROM lf)
,
fc AS (SELECT l.*, unnest(column_names) AS "column", unnest(column_types) AS col_type FROM l)
,
pt AS (SELECT table_name, "column", col_type, count(DISTINCT file_id) AS n, min(written_at) AS first
       FROM fc GROUP BY ALL),
rk AS (SELECT *, row_number() OVER (PARTITION BY table_name, "column" ORDER BY n DESC, col_type ASC) AS r FROM pt),
g AS (SELECT table_name, "column", list_sort(list(col_type)) AS types,
             min(CASE WHEN r > 1 THEN first END) AS first_seen FROM rk GROUP BY ALL),
f AS (SELECT table_name, "column", count(DISTINCT file_id) AS files FROM fc GROUP BY ALL)
SELECT table_name, "column", types, files, first_seen FROM g JOIN f USING (table_name, "column")
WHERE len(types) >= 2
