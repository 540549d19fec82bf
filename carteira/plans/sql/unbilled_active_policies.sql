-- Active policies with no premium payment at all.
SELECT policy_id, customer_id, line, annual_premium, start_date
FROM policies p
WHERE status = 'Ativa'
  AND NOT EXISTS (SELECT 1 FROM premium_payments m WHERE m.policy_id = p.policy_id)
