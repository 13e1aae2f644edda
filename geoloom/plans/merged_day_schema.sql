WITH lf AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_id) AS k FROM landing_files) WHERE k = 1),
l AS (SELECT * EXCLUDE (k), (CASE WHEN regexp_full_match(year, '[0-9]{1,9}') AND regexp_full_match(month, '[0-9]{1,9}') AND regexp_full_match(day, '[0-9]{1,9}') THEN try_strptime(lpad(CAST(CAST(year AS INT) AS VARCHAR),4,'0') || '-' || lpad(CAST(CAST(month AS INT) AS VARCHAR),2,'0') || '-' || lpad(CAST(CAST(day AS INT) AS VARCHAR),2,'0'), '%Y-%m-%d')::DATE END) AS landing_date FROM lf)
,
fc AS (SELECT l.*, unnest(column_names) AS "column", unnest(column_types) AS col_type FROM l)
,
t AS (SELECT table_name, year, month, day, count(DISTINCT file_id) AS total_files FROM l GROUP BY ALL)
SELECT table_name, year, month, day, "column",
       CASE WHEN count(DISTINCT col_type) = 1 THEN min(col_type)
            WHEN list_sort(list(DISTINCT col_type)) = ['bigint', 'double'] THEN 'double' ELSE 'string' END AS data_type,
       count(DISTINCT file_id) AS files, any_value(total_files) AS total_files
FROM fc JOIN t USING (table_name, year, month, day) GROUP BY table_name, year, month, day, "column"
