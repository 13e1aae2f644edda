WITH RECURSIVE b AS (SELECT f.fetch_id, f.body,
             NULLIF(regexp_extract(regexp_replace(regexp_replace(e.path, '\?.*$', ''), '/+$', ''), '([^/]*)$', 1), '')
               AS table_name
      FROM fetches f LEFT JOIN endpoints e USING (endpoint_id) WHERE f.status_code = 200),
v AS (SELECT *, coalesce(json_valid(body), false) AS ok FROM b),
t AS (SELECT *, CASE WHEN ok THEN body::JSON END AS j, CASE WHEN ok THEN json_type(body::JSON) END AS jt FROM v),
arr AS (SELECT fetch_id, table_name, json_extract(j, '$[*]') AS els FROM t WHERE jt = 'ARRAY'),
good_arr AS (SELECT * FROM arr WHERE len(els) > 0
             AND NOT list_bool_or(list_transform(els, lambda x: json_type(x) <> 'OBJECT'))),
recs AS (SELECT fetch_id, table_name, CAST(i AS INT) AS record_index, els[i + 1] AS r
         FROM (SELECT fetch_id, table_name, els, unnest(range(len(els))) AS i FROM good_arr)
         UNION ALL
         SELECT fetch_id, table_name, 0, j FROM t WHERE jt = 'OBJECT' AND len(json_keys(j)) > 0),
shape AS (SELECT fetch_id, table_name,
            CASE WHEN NOT ok THEN 'malformed'
                 WHEN jt = 'ARRAY' AND json_array_length(j) > 0
                      AND list_bool_or(list_transform(json_extract(j, '$[*]'), lambda x: json_type(x) <> 'OBJECT'))
                   THEN 'malformed'
                 WHEN jt IN ('ARRAY', 'OBJECT', 'NULL') THEN 'ok'
                 WHEN jt = 'VARCHAR' AND json_extract_string(j, '$') = '' THEN 'ok'
                 WHEN jt IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(json_extract_string(j, '$') AS DOUBLE) = 0 THEN 'ok'
                 WHEN jt = 'BOOLEAN' AND NOT CAST(json_extract_string(j, '$') AS BOOLEAN) THEN 'ok'
                 ELSE 'malformed' END AS s
          FROM t),
walk(fetch_id, table_name, record_index, path, val) AS (
  SELECT fetch_id, table_name, record_index, [k], r -> k
  FROM (SELECT *, unnest(json_keys(r)) AS k FROM recs)
  UNION ALL
  SELECT fetch_id, table_name, record_index, path || [k], val -> k
  FROM (SELECT *, unnest(json_keys(val)) AS k FROM walk WHERE json_type(val) = 'OBJECT')),
leaves AS (SELECT fetch_id, table_name, record_index, array_to_string(path, '.') AS key_path,
             left(regexp_replace(lower(array_to_string(path, '_')), '[^\p{L}\p{Nd}_]', '', 'g'), 300) AS "column",
             json_type(val) AS kind
           FROM walk WHERE json_type(val) <> 'OBJECT'),
coll AS (SELECT fetch_id, record_index, "column", list_sort(list(DISTINCT key_path)) AS key_paths
         FROM leaves GROUP BY ALL HAVING count(DISTINCT key_path) > 1)
SELECT fetch_id, record_index, "column", key_paths FROM coll
