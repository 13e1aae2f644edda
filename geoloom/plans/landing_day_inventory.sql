WITH lf AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_id) AS k FROM landing_files) WHERE k = 1),
l AS (SELECT * EXCLUDE (k), (CASE WHEN regexp_full_match(year, '[0-9]{1,9}') AND regexp_full_match(month, '[0-9]{1,9}') AND regexp_full_match(day, '[0-9]{1,9}') THEN try_strptime(lpad(CAST(CAST(year AS INT) AS VARCHAR),4,'0') || '-' || lpad(CAST(CAST(month AS INT) AS VARCHAR),2,'0') || '-' || lpad(CAST(CAST(day AS INT) AS VARCHAR),2,'0'), '%Y-%m-%d')::DATE END) AS landing_date FROM lf)

SELECT table_name, landing_date, count(DISTINCT file_id) AS files, sum(row_count)::BIGINT AS rows,
       coalesce(sum(size_bytes), 0)::BIGINT AS bytes,
       sum(CASE WHEN size_bytes IS NULL THEN 1 ELSE 0 END)::BIGINT AS unsized_files,
       count(DISTINCT (year, month, day)) AS directories, count(DISTINCT endpoint_id) AS endpoints
FROM l WHERE landing_date IS NOT NULL GROUP BY ALL
