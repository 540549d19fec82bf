-- Premium payment rows whose policy is unknown.
SELECT * FROM premium_payments m
WHERE NOT EXISTS (SELECT 1 FROM policies p WHERE p.policy_id = m.policy_id)
