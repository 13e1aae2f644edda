WITH t AS (SELECT * FROM task_runs),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ds, task_id
        ORDER BY try_number DESC, started_at DESC, run_id DESC) AS rk FROM t) WHERE rk = 1),
g AS (SELECT ds, task_id, count(*) AS tries, min(started_at) AS first_started,
             CASE WHEN bool_or(ended_at IS NULL) THEN NULL ELSE max(ended_at) END AS last_ended,
             max(ended_at) AS max_end,
             coalesce(sum(date_diff('microsecond', started_at, ended_at)) / 1e6, 0.0)::DOUBLE AS busy_seconds
      FROM t GROUP BY ds, task_id)

SELECT g.ds, g.task_id, CAST(g.tries AS INT) AS tries, f.state AS final_state, g.first_started, g.last_ended,
       g.busy_seconds, g.tries > 1 AS retried
FROM g JOIN f USING (ds, task_id)
