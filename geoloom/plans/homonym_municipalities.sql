WITH r AS (SELECT DISTINCT microrregiao.mesorregiao.uf.id AS uf_id, id, strip_accents(lower(regexp_replace(regexp_replace(nfc_normalize(nome), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))) AS name_key
           FROM municipality_records
           WHERE run_date IN ('2025-11-15') AND microrregiao.mesorregiao.uf.id IS NOT NULL AND nome IS NOT NULL)
SELECT uf_id, name_key, list_sort(list(id)) AS ids, CAST(count(*) AS INT) AS n
FROM r GROUP BY uf_id, name_key HAVING count(*) >= 2
