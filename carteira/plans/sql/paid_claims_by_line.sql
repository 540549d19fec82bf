-- Paid claims per line of the claimed policy, any policy status.
SELECT p.line,
       count(*) AS claim_count,
       sum(c.paid_amount::DECIMAL(18, 2))::DOUBLE AS total_paid
FROM claims c
JOIN policies p ON c.policy_id = p.policy_id
WHERE c.status = 'Pago'
GROUP BY p.line
