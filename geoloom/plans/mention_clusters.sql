WITH RECURSIVE m0 AS (SELECT mention_id, raw_text, state_hint,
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
keys AS (SELECT m2.mention_id, 'k:' || coalesce(strip_accents(lower(regexp_replace(regexp_replace(nfc_normalize(m2.t), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))), '') || chr(1) || coalesce(m2.state, chr(2)) AS g
         FROM m2),
labels AS (SELECT mention_id, 'l:' || CAST(label_municipio_id AS VARCHAR) AS g FROM place_mentions
           WHERE label_municipio_id IS NOT NULL),
edges AS (SELECT * FROM keys UNION ALL SELECT * FROM labels),
reach(item, other) AS (
  SELECT mention_id, mention_id FROM place_mentions
  UNION
  SELECT r.item, e2.mention_id FROM reach r JOIN edges e1 ON e1.mention_id = r.other JOIN edges e2 ON e2.g = e1.g),
comp AS (SELECT item AS mention_id, min(other) AS cluster_id FROM reach GROUP BY item)
SELECT mention_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM comp
