WITH r AS (SELECT id, microrregiao.mesorregiao.uf.id AS uf_micro,
                  regiao_imediata.regiao_intermediaria.uf.id AS uf_imediata
           FROM municipality_records WHERE run_date IN ('2025-11-15')),
c AS (SELECT *, CASE WHEN uf_micro IS NOT NULL AND uf_imediata IS NOT NULL AND uf_micro <> uf_imediata THEN 'mismatch'
                     WHEN uf_micro IS NULL AND uf_imediata IS NOT NULL THEN 'missing_micro'
                     WHEN uf_micro IS NOT NULL AND uf_imediata IS NULL THEN 'missing_imediata'
                     WHEN uf_micro IS NULL AND uf_imediata IS NULL THEN 'missing_both' END AS issue FROM r)
SELECT DISTINCT id, uf_micro, uf_imediata, issue FROM c WHERE issue IS NOT NULL
