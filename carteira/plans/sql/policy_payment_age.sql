-- Every active policy with its payment recency and days since the latest due date.
WITH r AS (
    SELECT policy_id, max(due_date) AS last_due_date, count(*) AS payment_count,
           count(*) FILTER (WHERE status = 'Inadimplente') AS defaulted_payments
    FROM premium_payments
    GROUP BY policy_id
)
SELECT p.policy_id, p.customer_id, p.line, p.annual_premium,
       r.last_due_date, r.payment_count, r.defaulted_payments,
       date_diff('day', r.last_due_date, current_date) AS days_since_payment
FROM policies p
LEFT JOIN r ON p.policy_id = r.policy_id
WHERE p.status = 'Ativa'
