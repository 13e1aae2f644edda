WITH r AS (SELECT id, microrregiao IS NOT NULL AS has_micro,
                  microrregiao.mesorregiao.uf.regiao.id AS g, microrregiao.mesorregiao.uf.id AS u,
                  microrregiao.mesorregiao.id AS me, microrregiao.id AS mi
           FROM municipality_records WHERE run_date IN ('2025-11-15'))
SELECT 'microrregiao' AS level, g AS regiao_id, u AS uf_id, me AS mesorregiao_id, mi AS microrregiao_id,
       count(DISTINCT id) AS municipalities FROM r WHERE has_micro GROUP BY ALL
UNION ALL SELECT 'mesorregiao', g, u, me, NULL, count(DISTINCT id) FROM r WHERE has_micro GROUP BY g, u, me
UNION ALL SELECT 'uf', g, u, NULL, NULL, count(DISTINCT id) FROM r WHERE has_micro GROUP BY g, u
UNION ALL SELECT 'regiao', g, NULL, NULL, NULL, count(DISTINCT id) FROM r WHERE has_micro GROUP BY g
UNION ALL SELECT 'total', NULL, NULL, NULL, NULL, count(DISTINCT id) FROM r
