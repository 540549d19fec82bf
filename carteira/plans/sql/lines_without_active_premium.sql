-- Lines with paid claims but no active policy.
SELECT p.line, count(*) AS claim_count,
       round(coalesce(sum(c.paid_amount::DECIMAL(18, 2)), 0), 2)::DOUBLE AS total_paid
FROM claims c JOIN policies p ON c.policy_id = p.policy_id
WHERE c.status = 'Pago' AND p.line IS NOT NULL
  AND p.line NOT IN (SELECT line FROM policies WHERE status = 'Ativa' AND line IS NOT NULL)
GROUP BY p.line
