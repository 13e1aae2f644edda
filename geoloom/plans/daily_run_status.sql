WITH t AS (SELECT * FROM task_runs),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ds, task_id
        ORDER BY try_number DESC, started_at DESC, run_id DESC) AS rk FROM t) WHERE rk = 1),
g AS (SELECT ds, task_id, count(*) AS tries, min(started_at) AS first_started,
             CASE WHEN bool_or(ended_at IS NULL) THEN NULL ELSE max(ended_at) END AS last_ended,
             max(ended_at) AS max_end,
             coalesce(sum(date_diff('microsecond', started_at, ended_at)) / 1e6, 0.0)::DOUBLE AS busy_seconds
      FROM t GROUP BY ds, task_id)

SELECT ds, count(*) AS instances,
       sum(CASE WHEN f.state = 'success' THEN 1 ELSE 0 END)::BIGINT AS succeeded,
       sum(CASE WHEN f.state = 'failed' THEN 1 ELSE 0 END)::BIGINT AS failed,
       sum(CASE WHEN f.state = 'upstream_failed' THEN 1 ELSE 0 END)::BIGINT AS upstream_failed,
       sum(CASE WHEN f.state = 'running' THEN 1 ELSE 0 END)::BIGINT AS running,
       min(g.first_started) AS first_started, max(g.max_end) AS last_ended,
       bool_and(f.state = 'success') AS complete
FROM f JOIN g USING (ds, task_id) GROUP BY ds
