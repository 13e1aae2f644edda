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
fr AS (SELECT endpoint_id, run_date AS ds, bool_or(coalesce(status_code = 200, false)) AS fetch_ok
       FROM s WHERE idx = least(coalesce(stop_at, logged), 4) GROUP BY ALL),
tf AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ds, task_id
        ORDER BY try_number DESC, started_at DESC, run_id DESC) AS rk FROM task_runs) WHERE rk = 1),
ta AS (SELECT endpoint_id, ds, bool_or(state = 'success') AS task_ok FROM tf WHERE endpoint_id IS NOT NULL GROUP BY ALL)
SELECT coalesce(ta.endpoint_id, fr.endpoint_id) AS endpoint_id, coalesce(ta.ds, fr.ds) AS ds, task_ok, fetch_ok
FROM ta FULL OUTER JOIN fr ON ta.endpoint_id = fr.endpoint_id AND ta.ds = fr.ds
WHERE task_ok IS NULL OR fetch_ok IS NULL OR task_ok <> fetch_ok
