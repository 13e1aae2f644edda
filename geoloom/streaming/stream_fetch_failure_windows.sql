SELECT endpoint_id, time_bucket(INTERVAL '1 hour', requested_at) AS window_start, count(*) AS attempts,
       sum(CASE WHEN status_code IS NULL OR status_code <> 200 THEN 1 ELSE 0 END)::BIGINT AS failures,
       sum(CASE WHEN status_code = 429 THEN 1 ELSE 0 END)::BIGINT AS throttled
FROM fetches GROUP BY ALL
