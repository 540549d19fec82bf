-- Premium instalments due outside their policy term, per policy.
SELECT m.policy_id, count(*) AS outside_payments,
       round(sum(m.amount::DECIMAL(18, 2)), 2)::DOUBLE AS outside_amount,
       min(m.due_date) AS first_due, max(m.due_date) AS last_due
FROM premium_payments m JOIN policies p ON m.policy_id = p.policy_id
WHERE m.due_date < p.start_date OR (p.end_date IS NOT NULL AND m.due_date > p.end_date)
GROUP BY m.policy_id
