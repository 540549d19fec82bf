-- Monthly paid claims with moving average, change and year-to-date paid.
WITH m AS (
    SELECT date_trunc('month', occurred_on)::DATE AS month,
           count(*) AS claim_count,
           round(sum(paid_amount::DECIMAL(18, 2)), 2) AS paid
    FROM claims
    WHERE status = 'Pago'
    GROUP BY 1
)
SELECT month, claim_count, paid::DOUBLE AS total_paid,
       round(avg(claim_count) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)::DECIMAL(38, 10), 2)::DOUBLE
           AS moving_avg_3m,
       lag(claim_count) OVER (ORDER BY month) AS prev_claim_count,
       claim_count - lag(claim_count) OVER (ORDER BY month) AS count_change,
       sum(paid) OVER (PARTITION BY year(month) ORDER BY month
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DOUBLE AS ytd_paid
FROM m
ORDER BY month
