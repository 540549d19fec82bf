-- Policies whose holder is not a known policyholder.
SELECT * FROM policies p
WHERE NOT EXISTS (SELECT 1 FROM policyholders h WHERE h.customer_id = p.customer_id)
