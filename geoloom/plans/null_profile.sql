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
)
SELECT run_day AS run_date, 'id' AS "column", count(*) AS rows, count(*) - count(id) AS nulls FROM f GROUP BY run_day
UNION ALL
SELECT run_day AS run_date, 'nome' AS "column", count(*) AS rows, count(*) - count(nome) AS nulls FROM f GROUP BY run_day
UNION ALL
SELECT run_day AS run_date, 'microrregiao_id' AS "column", count(*) AS rows, count(*) - count(microrregiao_id) AS nulls FROM f GROUP BY run_day
UNION ALL
SELECT run_day AS run_date, 'microrregiao_nome' AS "column", count(*) AS rows, count(*) - count(microrregiao_nome) AS nulls FROM f GROUP BY run_day
UNION ALL
SELECT run_day AS run_date, 'microrregiao_mesorregiao_id' AS "column", count(*) AS rows, count(*) - count(microrregiao_mesorregiao_id) AS nulls FROM f GROUP BY run_day
UNION ALL
SELECT run_day AS run_date, 'microrregiao_mesorregiao_nome' AS "column", count(*) AS rows, count(*) - count(microrregiao_mesorregiao_nome) AS nulls FROM f GROUP BY run_day
UNION ALL
SELECT run_day AS run_date, 'microrregiao_mesorregiao_uf_id' AS "column", count(*) AS rows, count(*) - count(microrregiao_mesorregiao_uf_id) AS nulls FROM f GROUP BY run_day
UNION ALL
SELECT run_day AS run_date, 'microrregiao_mesorregiao_uf_sigla' AS "column", count(*) AS rows, count(*) - count(microrregiao_mesorregiao_uf_sigla) AS nulls FROM f GROUP BY run_day
UNION ALL
SELECT run_day AS run_date, 'microrregiao_mesorregiao_uf_nome' AS "column", count(*) AS rows, count(*) - count(microrregiao_mesorregiao_uf_nome) AS nulls FROM f GROUP BY run_day
UNION ALL
SELECT run_day AS run_date, 'microrregiao_mesorregiao_uf_regiao_id' AS "column", count(*) AS rows, count(*) - count(microrregiao_mesorregiao_uf_regiao_id) AS nulls FROM f GROUP BY run_day
UNION ALL
SELECT run_day AS run_date, 'microrregiao_mesorregiao_uf_regiao_sigla' AS "column", count(*) AS rows, count(*) - count(microrregiao_mesorregiao_uf_regiao_sigla) AS nulls FROM f GROUP BY run_day
UNION ALL
SELECT run_day AS run_date, 'microrregiao_mesorregiao_uf_regiao_nome' AS "column", count(*) AS rows, count(*) - count(microrregiao_mesorregiao_uf_regiao_nome) AS nulls FROM f GROUP BY run_day
UNION ALL
SELECT run_day AS run_date, 'regiao_imediata_id' AS "column", count(*) AS rows, count(*) - count(regiao_imediata_id) AS nulls FROM f GROUP BY run_day
UNION ALL
SELECT run_day AS run_date, 'regiao_imediata_nome' AS "column", count(*) AS rows, count(*) - count(regiao_imediata_nome) AS nulls FROM f GROUP BY run_day
UNION ALL
SELECT run_day AS run_date, 'regiao_imediata_regiao_intermediaria_id' AS "column", count(*) AS rows, count(*) - count(regiao_imediata_regiao_intermediaria_id) AS nulls FROM f GROUP BY run_day
UNION ALL
SELECT run_day AS run_date, 'regiao_imediata_regiao_intermediaria_nome' AS "column", count(*) AS rows, count(*) - count(regiao_imediata_regiao_intermediaria_nome) AS nulls FROM f GROUP BY run_day
UNION ALL
SELECT run_day AS run_date, 'regiao_imediata_regiao_intermediaria_uf_id' AS "column", count(*) AS rows, count(*) - count(regiao_imediata_regiao_intermediaria_uf_id) AS nulls FROM f GROUP BY run_day
UNION ALL
SELECT run_day AS run_date, 'regiao_imediata_regiao_intermediaria_uf_sigla' AS "column", count(*) AS rows, count(*) - count(regiao_imediata_regiao_intermediaria_uf_sigla) AS nulls FROM f GROUP BY run_day
UNION ALL
SELECT run_day AS run_date, 'regiao_imediata_regiao_intermediaria_uf_nome' AS "column", count(*) AS rows, count(*) - count(regiao_imediata_regiao_intermediaria_uf_nome) AS nulls FROM f GROUP BY run_day
UNION ALL
SELECT run_day AS run_date, 'regiao_imediata_regiao_intermediaria_uf_regiao_id' AS "column", count(*) AS rows, count(*) - count(regiao_imediata_regiao_intermediaria_uf_regiao_id) AS nulls FROM f GROUP BY run_day
UNION ALL
SELECT run_day AS run_date, 'regiao_imediata_regiao_intermediaria_uf_regiao_sigla' AS "column", count(*) AS rows, count(*) - count(regiao_imediata_regiao_intermediaria_uf_regiao_sigla) AS nulls FROM f GROUP BY run_day
UNION ALL
SELECT run_day AS run_date, 'regiao_imediata_regiao_intermediaria_uf_regiao_nome' AS "column", count(*) AS rows, count(*) - count(regiao_imediata_regiao_intermediaria_uf_regiao_nome) AS nulls FROM f GROUP BY run_day
UNION ALL
SELECT run_day AS run_date, 'populacao' AS "column", count(*) AS rows, count(*) - count(populacao) AS nulls FROM f GROUP BY run_day
UNION ALL
SELECT run_day AS run_date, 'area_km2' AS "column", count(*) AS rows, count(*) - count(area_km2) AS nulls FROM f GROUP BY run_day
UNION ALL
SELECT run_day AS run_date, 'nomes_anteriores' AS "column", count(*) AS rows, count(*) - count(nomes_anteriores) AS nulls FROM f GROUP BY run_day
