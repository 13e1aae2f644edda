WITH p AS (SELECT DISTINCT id, (CASE WHEN regexp_full_match(run_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(run_date, '%Y-%m-%d')::DATE END) AS day FROM municipality_records
           WHERE (CASE WHEN regexp_full_match(run_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(run_date, '%Y-%m-%d')::DATE END) IS NOT NULL),
days AS (SELECT day, lag(day) OVER (ORDER BY day) AS prev FROM (SELECT DISTINCT day FROM p)),
c AS (SELECT day, count(*) AS municipalities FROM p GROUP BY day),
firsts AS (SELECT day, count(*) AS n FROM (SELECT id, min(day) AS day FROM p GROUP BY id) GROUP BY day)
SELECT d.day AS run_date, c.municipalities,
  coalesce((SELECT count(*) FROM p a WHERE a.day = d.prev
            AND NOT EXISTS (SELECT 1 FROM p b WHERE b.id = a.id AND b.day = d.day)), 0) AS missing,
  CASE WHEN d.prev IS NULL THEN 0 ELSE
  (SELECT count(*) FROM p a WHERE a.day = d.day
            AND NOT EXISTS (SELECT 1 FROM p b WHERE b.id = a.id AND b.day = d.prev)) END AS new_ids,
  (SELECT sum(n) FROM firsts f WHERE f.day <= d.day)::BIGINT AS ever_seen
FROM days d JOIN c USING (day)
