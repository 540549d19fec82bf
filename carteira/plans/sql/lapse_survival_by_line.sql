WITH watched AS (
    SELECT policy_id, line, start_date,
           least(coalesce(end_date, CAST(start_date + INTERVAL 1 YEAR AS DATE)) - 1, DATE '2024-01-31') AS last_day
    FROM policies
), ends AS (
    SELECT w.policy_id, w.line, w.start_date, w.last_day, min(p.due_date) AS defaulted_on
    FROM watched w
    LEFT JOIN premium_payments p
        ON p.policy_id = w.policy_id AND p.status = 'Inadimplente' AND p.due_date BETWEEN w.start_date AND w.last_day
    WHERE w.last_day >= w.start_date
    GROUP BY w.policy_id, w.line, w.start_date, w.last_day
), months AS (
    SELECT line, (coalesce(defaulted_on, last_day) - start_date) // 30 + 1 AS last_month, defaulted_on IS NOT NULL AS defaulted FROM ends
), per_month AS (
    SELECT m.line, n.month, count(*) AS at_risk, count(*) FILTER (m.defaulted AND m.last_month = n.month) AS defaults
    FROM months m JOIN (SELECT unnest(generate_series(1, (SELECT max(last_month) FROM months))) AS month) n ON n.month <= m.last_month
    GROUP BY m.line, n.month
)
SELECT a.line, CAST(a.month AS BIGINT) AS month, a.at_risk, a.defaults, product(1 - b.defaults / b.at_risk) AS share_without_default
FROM per_month a JOIN per_month b ON b.line IS NOT DISTINCT FROM a.line AND b.month <= a.month
GROUP BY a.line, a.month, a.at_risk, a.defaults
