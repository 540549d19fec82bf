WITH terms AS (
    SELECT customer_id, line, start_date, coalesce(end_date, CAST(start_date + INTERVAL 1 YEAR AS DATE)) AS end_date
    FROM policies
    WHERE line IS NOT NULL
), covered AS (
    SELECT DISTINCT customer_id, line, CAST(unnest(generate_series(start_date, end_date - 1, INTERVAL 1 DAY)) AS DATE) AS day
    FROM terms
    WHERE end_date > start_date
), following AS (
    SELECT *, lead(day) OVER (PARTITION BY customer_id, line ORDER BY day) AS next_day
    FROM covered
)
SELECT customer_id, line, day + 1 AS gap_start, next_day - 1 AS gap_end, CAST(next_day - day - 1 AS BIGINT) AS gap_days
FROM following
WHERE next_day > day + 1
