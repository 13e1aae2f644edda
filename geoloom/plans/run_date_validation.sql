WITH s AS (SELECT run_date FROM fetches UNION SELECT run_date FROM municipality_records)
SELECT run_date, (CASE WHEN regexp_full_match(run_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(run_date, '%Y-%m-%d')::DATE END) IS NOT NULL AS valid, (CASE WHEN regexp_full_match(run_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(run_date, '%Y-%m-%d')::DATE END) AS run_day,
       strftime((CASE WHEN regexp_full_match(run_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(run_date, '%Y-%m-%d')::DATE END), '%Y-%m-%d') AS canonical
FROM s
