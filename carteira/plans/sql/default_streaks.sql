WITH instalments AS (
    SELECT DISTINCT policy_id, payment_id, due_date, status = 'Inadimplente' AS defaulted FROM premium_payments
), runs AS (
    SELECT *, sum(CASE WHEN defaulted THEN 0 ELSE 1 END) OVER (PARTITION BY policy_id ORDER BY due_date, payment_id) AS run,
           sum(CASE WHEN defaulted THEN 0 ELSE 1 END) OVER (PARTITION BY policy_id) AS last_run
    FROM instalments
), streaks AS (
    SELECT policy_id, run = last_run AS is_current, count(*) AS length, min(due_date) AS first_due, max(due_date) AS last_due, run
    FROM runs
    WHERE defaulted
    GROUP BY policy_id, run, last_run
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY length DESC, run) AS place FROM streaks
)
SELECT policy_id, max(CASE WHEN place = 1 THEN length END) AS longest_streak, max(CASE WHEN place = 1 THEN first_due END) AS streak_start,
       max(CASE WHEN place = 1 THEN last_due END) AS streak_end, coalesce(max(CASE WHEN is_current THEN length END), 0) AS current_streak
FROM ranked
GROUP BY policy_id
