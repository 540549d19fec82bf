-- Paid claims per month of occurrence.
SELECT date_trunc('month', occurred_on)::DATE AS month,
       count(*) AS claim_count,
       round(sum(paid_amount::DECIMAL(18, 2)), 2)::DOUBLE AS total_paid
FROM claims
WHERE status = 'Pago'
GROUP BY 1
