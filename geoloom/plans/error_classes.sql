WITH e AS (SELECT *, regexp_extract(error, '^([^\r\n]*)', 1) AS line FROM task_runs WHERE error IS NOT NULL)
SELECT trim(CASE WHEN strpos(line, ':') > 0 THEN split_part(line, ':', 1) ELSE line END) AS error_class,
       count(*) AS failures, count(DISTINCT (ds, task_id)) AS instances, count(DISTINCT endpoint_id) AS endpoints,
       min(started_at) AS first_seen, max(started_at) AS last_seen
FROM e GROUP BY 1
