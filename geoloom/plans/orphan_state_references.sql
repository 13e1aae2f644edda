WITH m AS (SELECT row_number() OVER () AS rid, (CASE WHEN regexp_full_match(run_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(run_date, '%Y-%m-%d')::DATE END) AS run_day,
                  microrregiao.mesorregiao.uf.id AS a, regiao_imediata.regiao_intermediaria.uf.id AS b
           FROM municipality_records WHERE (CASE WHEN regexp_full_match(run_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(run_date, '%Y-%m-%d')::DATE END) IS NOT NULL),
refs AS (SELECT DISTINCT rid, run_day, uf_id FROM (
           SELECT rid, run_day, a AS uf_id FROM m UNION ALL SELECT rid, run_day, b FROM m) WHERE uf_id IS NOT NULL),
s AS (SELECT DISTINCT (CASE WHEN regexp_full_match(run_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(run_date, '%Y-%m-%d')::DATE END) AS run_day, id FROM state_records WHERE (CASE WHEN regexp_full_match(run_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(run_date, '%Y-%m-%d')::DATE END) IS NOT NULL)
SELECT run_day AS run_date, uf_id, count(*) AS rows FROM refs
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.run_day = refs.run_day AND s.id = refs.uf_id)
GROUP BY ALL
