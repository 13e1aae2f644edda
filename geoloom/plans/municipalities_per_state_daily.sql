SELECT (CASE WHEN regexp_full_match(run_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(run_date, '%Y-%m-%d')::DATE END) AS run_date,
       coalesce(microrregiao.mesorregiao.uf.id, regiao_imediata.regiao_intermediaria.uf.id) AS uf_id,
       count(DISTINCT id) AS municipalities, count(*) AS rows
FROM municipality_records WHERE (CASE WHEN regexp_full_match(run_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(run_date, '%Y-%m-%d')::DATE END) IS NOT NULL GROUP BY ALL
