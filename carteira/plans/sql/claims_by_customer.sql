-- Claims of any status and unrounded paid sum per customer of the claimed policy.
SELECT p.customer_id,
       count(*) AS claim_count,
       sum(c.paid_amount::DECIMAL(18, 2))::DOUBLE AS total_paid
FROM claims c
JOIN policies p ON c.policy_id = p.policy_id
GROUP BY p.customer_id
