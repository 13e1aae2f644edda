WITH s AS (SELECT id, (CASE WHEN regexp_full_match(run_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(run_date, '%Y-%m-%d')::DATE END) AS day, sigla, nome, regiao.id AS regiao_id,
                  regiao.sigla AS regiao_sigla, regiao.nome AS regiao_nome
           FROM state_records WHERE (CASE WHEN regexp_full_match(run_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(run_date, '%Y-%m-%d')::DATE END) IS NOT NULL),
dv AS (SELECT DISTINCT * FROM s),
v AS (SELECT id, day, list_sort(list(to_json({'sigla': sigla, 'nome': nome, 'regiao_id': regiao_id,
        'regiao_sigla': regiao_sigla, 'regiao_nome': regiao_nome}))) AS vs FROM dv GROUP BY id, day),
d AS (SELECT DISTINCT day FROM s),
seq AS (SELECT day, row_number() OVER (ORDER BY day) AS idx FROM d),
x AS (SELECT v.id, v.day, s.idx, v.vs, lag(s.idx) OVER w AS pidx, lag(v.vs) OVER w AS pvs
      FROM v JOIN seq s USING (day) WINDOW w AS (PARTITION BY v.id ORDER BY v.day)),
g AS (SELECT *, sum(CASE WHEN pidx IS NULL OR pidx <> idx - 1 OR pvs IS DISTINCT FROM vs THEN 1 ELSE 0 END)
               OVER (PARTITION BY id ORDER BY day) AS grp FROM x),
iv AS (SELECT id, grp, min(day) AS valid_from, max(day) AS valid_to FROM g GROUP BY id, grp)
SELECT DISTINCT iv.id, iv.valid_from, iv.valid_to, dv.sigla, dv.nome, dv.regiao_id, dv.regiao_sigla, dv.regiao_nome
FROM iv JOIN dv ON dv.id = iv.id AND dv.day = iv.valid_from
