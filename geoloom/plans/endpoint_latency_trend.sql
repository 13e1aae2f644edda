SELECT endpoint_id, CAST(requested_at AS DATE) AS day, count(*) AS requests, count(*) - count(elapsed_ms) AS unanswered,
       list_sort(list(elapsed_ms) FILTER (WHERE elapsed_ms IS NOT NULL))[(count(elapsed_ms) * 50 + 99) // 100] AS p50,
       list_sort(list(elapsed_ms) FILTER (WHERE elapsed_ms IS NOT NULL))[(count(elapsed_ms) * 95 + 99) // 100] AS p95
FROM fetches GROUP BY ALL
