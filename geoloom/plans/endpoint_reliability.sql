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
runs AS (
  SELECT endpoint_id, run_date, run_no,
         bool_or(idx <= 4 AND status_code = 200) AS ok, count(*) AS n,
         bool_or(attempt = 1 AND status_code = 200) AS first_ok,
         sum(CASE WHEN status_code IS NULL THEN 1 ELSE 0 END) AS ce
  FROM i GROUP BY ALL)
SELECT endpoint_id, count(*) AS runs, sum(CASE WHEN ok THEN 1 ELSE 0 END)::BIGINT AS ok_runs,
       sum(CASE WHEN n > 1 THEN 1 ELSE 0 END)::BIGINT AS retried_runs, sum(n)::BIGINT AS attempts,
       sum(ce)::BIGINT AS connection_errors,
       avg(CASE WHEN coalesce(first_ok, false) THEN 1.0 ELSE 0.0 END)::DOUBLE AS first_try_rate
FROM runs GROUP BY endpoint_id
