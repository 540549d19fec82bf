-- Defaulted and total payment rows per customer of the billed policy.
SELECT p.customer_id,
       count(*) FILTER (WHERE m.status = 'Inadimplente') AS defaulted_payments,
       count(*) AS total_payments
FROM premium_payments m
JOIN policies p ON m.policy_id = p.policy_id
GROUP BY p.customer_id
