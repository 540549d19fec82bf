-- Latest due date, payment rows and defaulted rows per billed policy.
SELECT policy_id,
       max(due_date) AS last_due_date,
       count(*) AS payment_count,
       count(*) FILTER (WHERE status = 'Inadimplente') AS defaulted_payments
FROM premium_payments
GROUP BY policy_id
