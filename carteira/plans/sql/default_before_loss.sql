WITH matched AS (
    SELECT c.claim_id, c.policy_id, c.occurred_on, c.status, p.payment_id, p.due_date, p.status AS payment_status,
           row_number() OVER (PARTITION BY c.claim_id ORDER BY p.due_date DESC NULLS LAST, p.payment_id DESC) AS place
    FROM claims c LEFT JOIN premium_payments p ON p.policy_id = c.policy_id AND p.due_date < c.occurred_on
)
SELECT claim_id, policy_id, occurred_on, payment_id, due_date, payment_status,
       coalesce(status = 'Pago' AND payment_status = 'Inadimplente', FALSE) AS paid_in_default
FROM matched
WHERE place = 1
