-- The twelve newest months of the monthly trend, month as text, newest first.
WITH m AS (
    SELECT date_trunc('month', occurred_on)::DATE AS month,
           count(*) AS claim_count,
           round(sum(paid_amount::DECIMAL(18, 2)), 2) AS paid
    FROM claims
    WHERE status = 'Pago'
    GROUP BY 1
), t AS (
    SELECT month, claim_count, paid::DOUBLE AS total_paid,
           round(avg(claim_count) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)::DECIMAL(38, 10), 2)::DOUBLE
               AS moving_avg_3m,
           lag(claim_count) OVER (ORDER BY month) AS prev_claim_count,
           claim_count - lag(claim_count) OVER (ORDER BY month) AS count_change
    FROM m
)
SELECT strftime(month, '%Y-%m') AS month, claim_count, total_paid, moving_avg_3m, prev_claim_count, count_change
FROM t
ORDER BY t.month DESC
LIMIT 12
