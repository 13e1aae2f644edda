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
