-- Billed instalments and amounts per due month and stored payment status.
SELECT date_trunc('month', due_date)::DATE AS month, status,
       count(*) AS payment_count,
       round(sum(amount::DECIMAL(18, 2)), 2)::DOUBLE AS total_amount
FROM premium_payments
GROUP BY 1, 2
ORDER BY month, status
