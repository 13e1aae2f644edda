WITH v AS (SELECT *, (CASE WHEN regexp_full_match(run_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(run_date, '%Y-%m-%d')::DATE END) AS run_day FROM municipality_records),
x AS (SELECT run_day, count(*) AS rows FROM v WHERE run_day IS NOT NULL GROUP BY run_day),
d AS (SELECT run_day, count(*) AS distinct_rows FROM (
        SELECT DISTINCT run_day, id, nome, microrregiao, regiao_imediata, populacao, area_km2,
               nomes_anteriores, run_date, delivery_file, landed_at FROM v WHERE run_day IS NOT NULL) GROUP BY run_day),
r AS (SELECT run_day, count(*) AS record_versions,
             sum(CASE WHEN files >= 2 THEN 1 ELSE 0 END)::BIGINT AS redelivered FROM (
        SELECT run_day, id, nome, microrregiao, regiao_imediata, populacao, area_km2, nomes_anteriores,
               run_date, count(DISTINCT delivery_file) AS files
        FROM v WHERE run_day IS NOT NULL GROUP BY ALL) GROUP BY run_day)
SELECT run_day AS run_date, rows, distinct_rows, rows - distinct_rows AS exact_repeats,
       record_versions, redelivered
FROM x JOIN d USING (run_day) JOIN r USING (run_day)
