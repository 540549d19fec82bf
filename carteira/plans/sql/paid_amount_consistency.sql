-- Claims rows whose paid amount contradicts their status or claimed amount.
SELECT claim_id, status, claimed_amount, paid_amount
FROM claims
WHERE (status = 'Pago' AND (paid_amount IS NULL OR paid_amount <= 0
                            OR (claimed_amount IS NOT NULL AND paid_amount > claimed_amount)))
   OR (status <> 'Pago' AND paid_amount IS NOT NULL AND paid_amount <> 0)
