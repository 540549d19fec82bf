-- Per month of loss: claims rows, late rows (over 90 days), longest delay and late paid amount.
WITH c AS (
    SELECT *, date_diff('day', occurred_on, reported_at::DATE) AS delay FROM claims
)
SELECT date_trunc('month', occurred_on)::DATE AS month,
       count(*) AS claim_count,
       count(*) FILTER (WHERE delay > 90) AS late_count,
       max(delay) AS max_delay_days,
       round(coalesce(sum(paid_amount::DECIMAL(18, 2)) FILTER (WHERE delay > 90 AND status = 'Pago'), 0), 2)::DOUBLE
           AS late_paid
FROM c
GROUP BY 1
ORDER BY month
