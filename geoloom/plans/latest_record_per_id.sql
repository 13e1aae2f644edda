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
o AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY run_day DESC, landed_at DESC, delivery_file DESC,
        nome ASC NULLS LAST, microrregiao_id ASC NULLS LAST, microrregiao_nome ASC NULLS LAST, microrregiao_mesorregiao_id ASC NULLS LAST, microrregiao_mesorregiao_nome ASC NULLS LAST, microrregiao_mesorregiao_uf_id ASC NULLS LAST, microrregiao_mesorregiao_uf_sigla ASC NULLS LAST, microrregiao_mesorregiao_uf_nome ASC NULLS LAST, microrregiao_mesorregiao_uf_regiao_id ASC NULLS LAST, microrregiao_mesorregiao_uf_regiao_sigla ASC NULLS LAST, microrregiao_mesorregiao_uf_regiao_nome ASC NULLS LAST, regiao_imediata_id ASC NULLS LAST, regiao_imediata_nome ASC NULLS LAST, regiao_imediata_regiao_intermediaria_id ASC NULLS LAST, regiao_imediata_regiao_intermediaria_nome ASC NULLS LAST, regiao_imediata_regiao_intermediaria_uf_id ASC NULLS LAST, regiao_imediata_regiao_intermediaria_uf_sigla ASC NULLS LAST, regiao_imediata_regiao_intermediaria_uf_nome ASC NULLS LAST, regiao_imediata_regiao_intermediaria_uf_regiao_id ASC NULLS LAST, regiao_imediata_regiao_intermediaria_uf_regiao_sigla ASC NULLS LAST, regiao_imediata_regiao_intermediaria_uf_regiao_nome ASC NULLS LAST, populacao ASC NULLS LAST, area_km2 ASC NULLS LAST, nomes_anteriores ASC NULLS LAST) AS rk FROM f)
SELECT id, nome, * EXCLUDE (id, nome, rk, delivery_file, run_day, landed_at), run_day, landed_at
FROM o WHERE rk = 1
