-- Claims rows whose policy is unknown.
SELECT * FROM claims c
WHERE NOT EXISTS (SELECT 1 FROM policies p WHERE p.policy_id = c.policy_id)
