WITH b AS (
  SELECT f.body, NULLIF(regexp_extract(regexp_replace(regexp_replace(e.path, '\?.*$', ''), '/+$', ''), '([^/]*)$', 1), '')
           AS table_name
  FROM fetches f LEFT JOIN endpoints e USING (endpoint_id) WHERE f.status_code = 200),
v AS (SELECT *, coalesce(json_valid(body), false) AS ok FROM b),
t AS (SELECT *, CASE WHEN ok THEN json_type(body::JSON) END AS jt FROM v),
s AS (SELECT table_name, body,
        CASE WHEN NOT ok THEN 'invalid_json'
             WHEN jt = 'NULL' THEN 'empty'
             WHEN jt = 'ARRAY' AND json_array_length(body::JSON) = 0 THEN 'empty'
             WHEN jt = 'OBJECT' AND len(json_keys(body::JSON)) = 0 THEN 'empty'
             WHEN jt = 'VARCHAR' AND json_extract_string(body::JSON, '$') = '' THEN 'empty'
             WHEN jt IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(json_extract_string(body::JSON, '$') AS DOUBLE) = 0 THEN 'empty'
             WHEN jt = 'BOOLEAN' AND NOT CAST(json_extract_string(body::JSON, '$') AS BOOLEAN) THEN 'empty'
             WHEN jt = 'ARRAY' AND list_bool_or(list_transform(json_extract(body::JSON, '$[*]'),
                                                lambda x: json_type(x) <> 'OBJECT')) THEN 'mixed_array'
             WHEN jt = 'ARRAY' THEN 'array'
             WHEN jt = 'OBJECT' THEN 'object'
             ELSE 'scalar' END AS shape
      FROM t)
SELECT table_name, shape, count(*) AS bodies, coalesce(sum(octet_length(encode(body))), 0)::BIGINT AS bytes
FROM s GROUP BY ALL
