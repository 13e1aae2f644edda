WITH v AS (SELECT *, (CASE WHEN regexp_full_match(run_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(run_date, '%Y-%m-%d')::DATE END) AS run_day FROM municipality_records)
SELECT delivery_file, run_day, min(landed_at) AS first_landed,
       CAST(date_diff('day', run_day, CAST(min(landed_at) AS DATE)) AS INT) AS days_late,
       count(*) AS rows
FROM v WHERE run_day IS NOT NULL GROUP BY delivery_file, run_day
HAVING bool_or(CAST(landed_at AS DATE) > run_day)
