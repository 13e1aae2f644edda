WITH f AS (
SELECT 
  id, nome,
  microrregiao.id AS microrregiao_id, microrregiao.nome AS microrregiao_nome,
  microrregiao.mesorregiao.id AS microrregiao_mesorregiao_id,
  microrregiao.mesorregiao.nome AS microrregiao_mesorregiao_nome,
  microrregiao.mesorregiao.uf.id AS microrregiao_mesorregiao_uf_id,
  microrregiao.mesorregiao.uf.sigla AS microrregiao_mesorregiao_uf_sigla,
  microrregiao.mesorregiao.uf.nome AS microrregiao_mesorregiao_uf_nome,
  microrregiao.mesorregiao.uf.regiao.id AS microrregiao_mesorregiao_uf_regiao_id,
  microrregiao.mesorregiao.uf.regiao.sigla AS microrregiao_mesorregiao_uf_regiao_sigla,
  microrregiao.mesorregiao.uf.regiao.nome AS microrregiao_mesorregiao_uf_regiao_nome,
  regiao_imediata.id AS regiao_imediata_id, regiao_imediata.nome AS regiao_imediata_nome,
  regiao_imediata.regiao_intermediaria.id AS regiao_imediata_regiao_intermediaria_id,
  regiao_imediata.regiao_intermediaria.nome AS regiao_imediata_regiao_intermediaria_nome,
  regiao_imediata.regiao_intermediaria.uf.id AS regiao_imediata_regiao_intermediaria_uf_id,
  regiao_imediata.regiao_intermediaria.uf.sigla AS regiao_imediata_regiao_intermediaria_uf_sigla,
  regiao_imediata.regiao_intermediaria.uf.nome AS regiao_imediata_regiao_intermediaria_uf_nome,
  regiao_imediata.regiao_intermediaria.uf.regiao.id AS regiao_imediata_regiao_intermediaria_uf_regiao_id,
  regiao_imediata.regiao_intermediaria.uf.regiao.sigla AS regiao_imediata_regiao_intermediaria_uf_regiao_sigla,
  regiao_imediata.regiao_intermediaria.uf.regiao.nome AS regiao_imediata_regiao_intermediaria_uf_regiao_nome,
  populacao, area_km2, nomes_anteriores, (CASE WHEN regexp_full_match(run_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(run_date, '%Y-%m-%d')::DATE END) AS run_day, landed_at, delivery_file
FROM municipality_records WHERE (CASE WHEN regexp_full_match(run_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(run_date, '%Y-%m-%d')::DATE END) IS NOT NULL
),
v AS (SELECT id, run_day, list_sort(list(DISTINCT to_json({'nome': nome, 'microrregiao_id': microrregiao_id, 'microrregiao_nome': microrregiao_nome, 'microrregiao_mesorregiao_id': microrregiao_mesorregiao_id, 'microrregiao_mesorregiao_nome': microrregiao_mesorregiao_nome, 'microrregiao_mesorregiao_uf_id': microrregiao_mesorregiao_uf_id, 'microrregiao_mesorregiao_uf_sigla': microrregiao_mesorregiao_uf_sigla, 'microrregiao_mesorregiao_uf_nome': microrregiao_mesorregiao_uf_nome, 'microrregiao_mesorregiao_uf_regiao_id': microrregiao_mesorregiao_uf_regiao_id, 'microrregiao_mesorregiao_uf_regiao_sigla': microrregiao_mesorregiao_uf_regiao_sigla, 'microrregiao_mesorregiao_uf_regiao_nome': microrregiao_mesorregiao_uf_regiao_nome, 'regiao_imediata_id': regiao_imediata_id, 'regiao_imediata_nome': regiao_imediata_nome, 'regiao_imediata_regiao_intermediaria_id': regiao_imediata_regiao_intermediaria_id, 'regiao_imediata_regiao_intermediaria_nome': regiao_imediata_regiao_intermediaria_nome, 'regiao_imediata_regiao_intermediaria_uf_id': regiao_imediata_regiao_intermediaria_uf_id, 'regiao_imediata_regiao_intermediaria_uf_sigla': regiao_imediata_regiao_intermediaria_uf_sigla, 'regiao_imediata_regiao_intermediaria_uf_nome': regiao_imediata_regiao_intermediaria_uf_nome, 'regiao_imediata_regiao_intermediaria_uf_regiao_id': regiao_imediata_regiao_intermediaria_uf_regiao_id, 'regiao_imediata_regiao_intermediaria_uf_regiao_sigla': regiao_imediata_regiao_intermediaria_uf_regiao_sigla, 'regiao_imediata_regiao_intermediaria_uf_regiao_nome': regiao_imediata_regiao_intermediaria_uf_regiao_nome, 'populacao': populacao, 'area_km2': area_km2, 'nomes_anteriores': nomes_anteriores}))) AS vs FROM f GROUP BY id, run_day),
d AS (SELECT DISTINCT run_day FROM f),
seq AS (SELECT run_day, lag(run_day) OVER (ORDER BY run_day) AS prev,
               lead(run_day) OVER (ORDER BY run_day) AS nxt,
               row_number() OVER (ORDER BY run_day) AS idx FROM d)
,
x AS (SELECT v.id, v.run_day, s.idx, v.vs,
             lag(s.idx) OVER w AS pidx, lag(v.vs) OVER w AS pvs
      FROM v JOIN seq s USING (run_day) WINDOW w AS (PARTITION BY v.id ORDER BY v.run_day)),
g AS (SELECT *, sum(CASE WHEN pidx IS NULL OR pidx <> idx - 1 OR pvs IS DISTINCT FROM vs THEN 1 ELSE 0 END)
               OVER (PARTITION BY id ORDER BY run_day) AS grp FROM x)
SELECT id, min(run_day) AS valid_from, max(run_day) AS valid_to, CAST(any_value(len(vs)) AS INT) AS versions,
       max(run_day) = (SELECT max(run_day) FROM d) AS is_current
FROM g GROUP BY id, grp
