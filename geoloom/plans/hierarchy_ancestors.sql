WITH RECURSIVE nodes AS (
WITH r AS (SELECT * FROM municipality_records WHERE run_date IN ('2025-11-15')),
n AS (
  SELECT 'municipio' AS level, id, nome AS name, 'microrregiao' AS parent_level, microrregiao.id AS parent_id
    FROM r WHERE microrregiao IS NOT NULL
  UNION ALL SELECT 'municipio', id, nome, 'regiao_imediata', regiao_imediata.id FROM r WHERE regiao_imediata IS NOT NULL
  UNION ALL SELECT 'municipio', id, nome, NULL, NULL FROM r WHERE microrregiao IS NULL AND regiao_imediata IS NULL
  UNION ALL SELECT 'microrregiao', microrregiao.id, microrregiao.nome,
      CASE WHEN microrregiao.mesorregiao.id IS NOT NULL THEN 'mesorregiao' END, microrregiao.mesorregiao.id
    FROM r WHERE microrregiao IS NOT NULL
  UNION ALL SELECT 'mesorregiao', microrregiao.mesorregiao.id, microrregiao.mesorregiao.nome,
      CASE WHEN microrregiao.mesorregiao.uf.id IS NOT NULL THEN 'uf' END, microrregiao.mesorregiao.uf.id
    FROM r WHERE microrregiao.mesorregiao IS NOT NULL
  UNION ALL SELECT 'uf', microrregiao.mesorregiao.uf.id, microrregiao.mesorregiao.uf.nome,
      CASE WHEN microrregiao.mesorregiao.uf.regiao.id IS NOT NULL THEN 'regiao' END, microrregiao.mesorregiao.uf.regiao.id
    FROM r WHERE microrregiao.mesorregiao.uf IS NOT NULL
  UNION ALL SELECT 'regiao', microrregiao.mesorregiao.uf.regiao.id, microrregiao.mesorregiao.uf.regiao.nome, NULL, NULL
    FROM r WHERE microrregiao.mesorregiao.uf.regiao IS NOT NULL
  UNION ALL SELECT 'regiao_imediata', regiao_imediata.id, regiao_imediata.nome,
      CASE WHEN regiao_imediata.regiao_intermediaria.id IS NOT NULL THEN 'regiao_intermediaria' END,
      regiao_imediata.regiao_intermediaria.id
    FROM r WHERE regiao_imediata IS NOT NULL
  UNION ALL SELECT 'regiao_intermediaria', regiao_imediata.regiao_intermediaria.id, regiao_imediata.regiao_intermediaria.nome,
      CASE WHEN regiao_imediata.regiao_intermediaria.uf.id IS NOT NULL THEN 'uf' END, regiao_imediata.regiao_intermediaria.uf.id
    FROM r WHERE regiao_imediata.regiao_intermediaria IS NOT NULL
  UNION ALL SELECT 'uf', regiao_imediata.regiao_intermediaria.uf.id, regiao_imediata.regiao_intermediaria.uf.nome,
      CASE WHEN regiao_imediata.regiao_intermediaria.uf.regiao.id IS NOT NULL THEN 'regiao' END,
      regiao_imediata.regiao_intermediaria.uf.regiao.id
    FROM r WHERE regiao_imediata.regiao_intermediaria.uf IS NOT NULL
  UNION ALL SELECT 'regiao', regiao_imediata.regiao_intermediaria.uf.regiao.id,
      regiao_imediata.regiao_intermediaria.uf.regiao.nome, NULL, NULL
    FROM r WHERE regiao_imediata.regiao_intermediaria.uf.regiao IS NOT NULL)
SELECT DISTINCT level, id, name, parent_level, parent_id FROM n
),
links AS (SELECT DISTINCT level, id, parent_level, parent_id FROM nodes WHERE parent_id IS NOT NULL),
paths(level, id, ancestor_level, ancestor_id, depth) AS (
  SELECT level, id, parent_level, parent_id, 1 FROM links
  UNION
  SELECT p.level, p.id, l.parent_level, l.parent_id, p.depth + 1
  FROM paths p JOIN links l ON p.ancestor_level = l.level AND p.ancestor_id = l.id WHERE p.depth < 32)
SELECT level, id, ancestor_level, ancestor_id, CAST(min(depth) AS INT) AS depth FROM paths GROUP BY ALL
