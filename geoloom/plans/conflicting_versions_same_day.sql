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
dv AS (SELECT DISTINCT run_day, id, nome, microrregiao_id, microrregiao_nome, microrregiao_mesorregiao_id, microrregiao_mesorregiao_nome, microrregiao_mesorregiao_uf_id, microrregiao_mesorregiao_uf_sigla, microrregiao_mesorregiao_uf_nome, microrregiao_mesorregiao_uf_regiao_id, microrregiao_mesorregiao_uf_regiao_sigla, microrregiao_mesorregiao_uf_regiao_nome, regiao_imediata_id, regiao_imediata_nome, regiao_imediata_regiao_intermediaria_id, regiao_imediata_regiao_intermediaria_nome, regiao_imediata_regiao_intermediaria_uf_id, regiao_imediata_regiao_intermediaria_uf_sigla, regiao_imediata_regiao_intermediaria_uf_nome, regiao_imediata_regiao_intermediaria_uf_regiao_id, regiao_imediata_regiao_intermediaria_uf_regiao_sigla, regiao_imediata_regiao_intermediaria_uf_regiao_nome, populacao, area_km2, nomes_anteriores FROM f)
SELECT run_day AS run_date, id, CAST(count(*) AS INT) AS versions, list_sort(list_filter([CASE WHEN count(DISTINCT to_json({'v': nome})) > 1 THEN 'nome' END, CASE WHEN count(DISTINCT to_json({'v': microrregiao_id})) > 1 THEN 'microrregiao_id' END, CASE WHEN count(DISTINCT to_json({'v': microrregiao_nome})) > 1 THEN 'microrregiao_nome' END, CASE WHEN count(DISTINCT to_json({'v': microrregiao_mesorregiao_id})) > 1 THEN 'microrregiao_mesorregiao_id' END, CASE WHEN count(DISTINCT to_json({'v': microrregiao_mesorregiao_nome})) > 1 THEN 'microrregiao_mesorregiao_nome' END, CASE WHEN count(DISTINCT to_json({'v': microrregiao_mesorregiao_uf_id})) > 1 THEN 'microrregiao_mesorregiao_uf_id' END, CASE WHEN count(DISTINCT to_json({'v': microrregiao_mesorregiao_uf_sigla})) > 1 THEN 'microrregiao_mesorregiao_uf_sigla' END, CASE WHEN count(DISTINCT to_json({'v': microrregiao_mesorregiao_uf_nome})) > 1 THEN 'microrregiao_mesorregiao_uf_nome' END, CASE WHEN count(DISTINCT to_json({'v': microrregiao_mesorregiao_uf_regiao_id})) > 1 THEN 'microrregiao_mesorregiao_uf_regiao_id' END, CASE WHEN count(DISTINCT to_json({'v': microrregiao_mesorregiao_uf_regiao_sigla})) > 1 THEN 'microrregiao_mesorregiao_uf_regiao_sigla' END, CASE WHEN count(DISTINCT to_json({'v': microrregiao_mesorregiao_uf_regiao_nome})) > 1 THEN 'microrregiao_mesorregiao_uf_regiao_nome' END, CASE WHEN count(DISTINCT to_json({'v': regiao_imediata_id})) > 1 THEN 'regiao_imediata_id' END, CASE WHEN count(DISTINCT to_json({'v': regiao_imediata_nome})) > 1 THEN 'regiao_imediata_nome' END, CASE WHEN count(DISTINCT to_json({'v': regiao_imediata_regiao_intermediaria_id})) > 1 THEN 'regiao_imediata_regiao_intermediaria_id' END, CASE WHEN count(DISTINCT to_json({'v': regiao_imediata_regiao_intermediaria_nome})) > 1 THEN 'regiao_imediata_regiao_intermediaria_nome' END, CASE WHEN count(DISTINCT to_json({'v': regiao_imediata_regiao_intermediaria_uf_id})) > 1 THEN 'regiao_imediata_regiao_intermediaria_uf_id' END, CASE WHEN count(DISTINCT to_json({'v': regiao_imediata_regiao_intermediaria_uf_sigla})) > 1 THEN 'regiao_imediata_regiao_intermediaria_uf_sigla' END, CASE WHEN count(DISTINCT to_json({'v': regiao_imediata_regiao_intermediaria_uf_nome})) > 1 THEN 'regiao_imediata_regiao_intermediaria_uf_nome' END, CASE WHEN count(DISTINCT to_json({'v': regiao_imediata_regiao_intermediaria_uf_regiao_id})) > 1 THEN 'regiao_imediata_regiao_intermediaria_uf_regiao_id' END, CASE WHEN count(DISTINCT to_json({'v': regiao_imediata_regiao_intermediaria_uf_regiao_sigla})) > 1 THEN 'regiao_imediata_regiao_intermediaria_uf_regiao_sigla' END, CASE WHEN count(DISTINCT to_json({'v': regiao_imediata_regiao_intermediaria_uf_regiao_nome})) > 1 THEN 'regiao_imediata_regiao_intermediaria_uf_regiao_nome' END, CASE WHEN count(DISTINCT to_json({'v': populacao})) > 1 THEN 'populacao' END, CASE WHEN count(DISTINCT to_json({'v': area_km2})) > 1 THEN 'area_km2' END, CASE WHEN count(DISTINCT to_json({'v': nomes_anteriores})) > 1 THEN 'nomes_anteriores' END], lambda x: x IS NOT NULL)) AS differing_columns
FROM dv GROUP BY run_day, id HAVING count(*) >= 2
