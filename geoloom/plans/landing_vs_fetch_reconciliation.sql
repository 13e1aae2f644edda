WITH o AS (
  SELECT *, SUM(CASE WHEN attempt = 1 THEN 1 ELSE 0 END) OVER (
             PARTITION BY endpoint_id, run_date ORDER BY requested_at, fetch_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rn0
  FROM fetches),
r AS (
  SELECT *, CAST(greatest(rn0, 1) AS INT) AS run_no FROM o),
i AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY endpoint_id, run_date, run_no ORDER BY requested_at, fetch_id) AS idx
  FROM r)
,
s AS (
  SELECT *, min(CASE WHEN NOT (status_code IS NULL OR status_code IN (429,500,502,503,504)) THEN idx END)
              OVER (PARTITION BY endpoint_id, run_date, run_no) AS stop_at,
            count(*) OVER (PARTITION BY endpoint_id, run_date, run_no) AS logged
  FROM i),
fr AS (SELECT endpoint_id, (CASE WHEN regexp_full_match(run_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(run_date, '%Y-%m-%d')::DATE END) AS day, bool_or(coalesce(status_code = 200, false)) AS fetch_ok
       FROM s WHERE idx = least(coalesce(stop_at, logged), 4) AND (CASE WHEN regexp_full_match(run_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(run_date, '%Y-%m-%d')::DATE END) IS NOT NULL
       GROUP BY ALL),
lf AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_id) AS k FROM landing_files) WHERE k = 1),
ld AS (SELECT endpoint_id, (CASE WHEN regexp_full_match(year, '[0-9]{1,9}') AND regexp_full_match(month, '[0-9]{1,9}') AND regexp_full_match(day, '[0-9]{1,9}') THEN try_strptime(lpad(CAST(CAST(year AS INT) AS VARCHAR),4,'0') || '-' || lpad(CAST(CAST(month AS INT) AS VARCHAR),2,'0') || '-' || lpad(CAST(CAST(day AS INT) AS VARCHAR),2,'0'), '%Y-%m-%d')::DATE END) AS day, count(DISTINCT file_id) AS files
       FROM lf WHERE endpoint_id IS NOT NULL GROUP BY ALL),
ldv AS (SELECT * FROM ld WHERE day IS NOT NULL)
SELECT coalesce(fr.endpoint_id, ldv.endpoint_id) AS endpoint_id, coalesce(fr.day, ldv.day) AS day,
       fr.fetch_ok, coalesce(ldv.files, 0)::BIGINT AS files
FROM fr FULL OUTER JOIN ldv ON fr.endpoint_id = ldv.endpoint_id AND fr.day = ldv.day
WHERE (fr.fetch_ok AND coalesce(ldv.files, 0) = 0) OR (coalesce(ldv.files, 0) > 0 AND NOT coalesce(fr.fetch_ok, false))
