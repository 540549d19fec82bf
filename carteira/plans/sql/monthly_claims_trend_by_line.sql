-- The monthly paid-claims trend of each line of business.
WITH m AS (
    SELECT p.line, date_trunc('month', c.occurred_on)::DATE AS month,
           count(*) AS claim_count,
           round(sum(c.paid_amount::DECIMAL(18, 2)), 2) AS paid
    FROM claims c JOIN policies p ON c.policy_id = p.policy_id
    WHERE c.status = 'Pago'
    GROUP BY 1, 2
)
SELECT line, month, claim_count, paid::DOUBLE AS total_paid,
       round(avg(claim_count) OVER (PARTITION BY line ORDER BY month
                                    ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)::DECIMAL(38, 10), 2)::DOUBLE
           AS moving_avg_3m,
       lag(claim_count) OVER (PARTITION BY line ORDER BY month) AS prev_claim_count,
       claim_count - lag(claim_count) OVER (PARTITION BY line ORDER BY month) AS count_change,
       sum(paid) OVER (PARTITION BY line, year(month) ORDER BY month
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DOUBLE AS ytd_paid
FROM m
ORDER BY line NULLS LAST, month
