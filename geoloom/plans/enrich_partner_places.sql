WITH silver AS (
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
o AS (SELECT *, row_number() OVER (PARTITION BY id, run_day ORDER BY landed_at DESC, delivery_file DESC,
        nome ASC NULLS LAST, microrregiao_id ASC NULLS LAST, microrregiao_nome ASC NULLS LAST, microrregiao_mesorregiao_id ASC NULLS LAST, microrregiao_mesorregiao_nome ASC NULLS LAST, microrregiao_mesorregiao_uf_id ASC NULLS LAST, microrregiao_mesorregiao_uf_sigla ASC NULLS LAST, microrregiao_mesorregiao_uf_nome ASC NULLS LAST, microrregiao_mesorregiao_uf_regiao_id ASC NULLS LAST, microrregiao_mesorregiao_uf_regiao_sigla ASC NULLS LAST, microrregiao_mesorregiao_uf_regiao_nome ASC NULLS LAST, regiao_imediata_id ASC NULLS LAST, regiao_imediata_nome ASC NULLS LAST, regiao_imediata_regiao_intermediaria_id ASC NULLS LAST, regiao_imediata_regiao_intermediaria_nome ASC NULLS LAST, regiao_imediata_regiao_intermediaria_uf_id ASC NULLS LAST, regiao_imediata_regiao_intermediaria_uf_sigla ASC NULLS LAST, regiao_imediata_regiao_intermediaria_uf_nome ASC NULLS LAST, regiao_imediata_regiao_intermediaria_uf_regiao_id ASC NULLS LAST, regiao_imediata_regiao_intermediaria_uf_regiao_sigla ASC NULLS LAST, regiao_imediata_regiao_intermediaria_uf_regiao_nome ASC NULLS LAST, populacao ASC NULLS LAST, area_km2 ASC NULLS LAST, nomes_anteriores ASC NULLS LAST) AS rk,
        coalesce(microrregiao_mesorregiao_uf_id, regiao_imediata_regiao_intermediaria_uf_id) AS uf_id FROM f),
c AS (SELECT * FROM o WHERE rk = 1),
s AS (SELECT id AS state, (CASE WHEN regexp_full_match(run_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(run_date, '%Y-%m-%d')::DATE END) AS state_date, landed_at, sigla, nome AS uf, regiao.id AS regiao_id, regiao.sigla AS regiao_sigla,
             regiao.nome AS regiao_nome FROM state_records WHERE (CASE WHEN regexp_full_match(run_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(run_date, '%Y-%m-%d')::DATE END) IS NOT NULL),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY state, state_date ORDER BY landed_at DESC, sigla NULLS LAST,
           uf NULLS LAST, regiao_id NULLS LAST, regiao_sigla NULLS LAST, regiao_nome NULLS LAST) AS k FROM s) WHERE k = 1)
SELECT run_day AS run_date, id, nullif(regexp_replace(nfc_normalize(nome), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS nome, populacao, area_km2, uf_id, best.sigla AS uf_sigla, nullif(regexp_replace(nfc_normalize(uf), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS uf_nome,
       best.regiao_id, best.regiao_sigla, best.regiao_nome, state_date
FROM c ASOF LEFT JOIN best ON c.uf_id = best.state AND c.run_day >= best.state_date
),
resolved AS (
WITH m0 AS (SELECT mention_id, raw_text, state_hint,
         CASE WHEN regexp_matches(raw_text, '^(?s:.*) - [A-Za-z]{2}\s*$')
                THEN regexp_extract(raw_text, '^((?s:.*)) - ([A-Za-z]{2})\s*$', 1)
              WHEN regexp_matches(raw_text, '^(?s:.*)/[A-Za-z]{2}\s*$')
                THEN regexp_extract(raw_text, '^((?s:.*))/([A-Za-z]{2})\s*$', 1)
              ELSE raw_text END AS body,
         upper(CASE WHEN regexp_matches(raw_text, '^(?s:.*) - [A-Za-z]{2}\s*$')
                THEN regexp_extract(raw_text, '^((?s:.*)) - ([A-Za-z]{2})\s*$', 2)
              WHEN regexp_matches(raw_text, '^(?s:.*)/[A-Za-z]{2}\s*$')
                THEN regexp_extract(raw_text, '^((?s:.*))/([A-Za-z]{2})\s*$', 2) END) AS suffix
       FROM place_mentions),
m1 AS (SELECT *, regexp_replace(body, '^\s+', '') AS b FROM m0),
m2 AS (SELECT mention_id, coalesce(suffix, upper(state_hint)) AS state,
         CASE WHEN starts_with(lower(b), 'sta. ') THEN 'santa ' || substr(b, 6)
              WHEN starts_with(lower(b), 's. ') THEN 'sao ' || substr(b, 4)
              WHEN starts_with(lower(b), 'n. ') THEN 'nova ' || substr(b, 4)
              ELSE b END AS t
       FROM m1),
m AS (SELECT mention_id, state, strip_accents(lower(regexp_replace(regexp_replace(nfc_normalize(t), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) AS k FROM m2),
c AS (SELECT DISTINCT id, strip_accents(lower(regexp_replace(regexp_replace(nfc_normalize(nome), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) AS k, microrregiao.mesorregiao.uf.sigla AS sigla
      FROM municipality_records WHERE nome IS NOT NULL),
j AS (SELECT m.mention_id, count(DISTINCT c.id) AS n, min(c.id) AS any_id
      FROM m LEFT JOIN c ON c.k = m.k AND (m.state IS NULL OR c.sigla = m.state) GROUP BY m.mention_id)
SELECT mention_id, CASE WHEN n = 1 THEN any_id END AS municipio_id,
       CASE WHEN n = 1 THEN 'matched' WHEN n > 1 THEN 'ambiguous' ELSE 'unmatched' END AS status
FROM j
),
mentions AS (SELECT mention_id, source, observed_at::DATE AS day, status, municipio_id
             FROM place_mentions JOIN resolved USING (mention_id))
SELECT mention_id, source, status, municipio_id, nome, uf_sigla, regiao_nome, populacao, area_km2, run_date AS as_of
FROM mentions ASOF LEFT JOIN silver ON municipio_id = silver.id AND day >= silver.run_date
