WITH lf AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_id) AS k FROM landing_files) WHERE k = 1),
l AS (SELECT * EXCLUDE (k), (CASE WHEN regexp_full_match(year, '[0-9]{1,9}') AND regexp_full_match(month, '[0-9]{1,9}') AND regexp_full_match(day, '[0-9]{1,9}') THEN try_strptime(lpad(CAST(CAST(year AS INT) AS VARCHAR),4,'0') || '-' || lpad(CAST(CAST(month AS INT) AS VARCHAR),2,'0') || '-' || lpad(CAST(CAST(day AS INT) AS VARCHAR),2,'0'), '%Y-%m-%d')::DATE END) AS landing_date FROM lf)

SELECT file_id, 'unpadded' AS issue FROM l
  WHERE NOT (regexp_full_match(year, '[0-9]{4}') AND regexp_full_match(month, '[0-9]{2}') AND regexp_full_match(day, '[0-9]{2}'))
UNION ALL SELECT file_id, 'invalid_date' FROM l WHERE landing_date IS NULL
UNION ALL SELECT file_id, 'empty_table_name' FROM l WHERE trim(table_name) = ''
UNION ALL SELECT file_id, 'bad_table_name' FROM l WHERE trim(table_name) <> '' AND NOT regexp_full_match(table_name, '[A-Za-z0-9_À-ÿ]+')
