-- Row count of each input table.
SELECT 'policyholders' AS table_name, count(*) AS row_count FROM policyholders
UNION ALL SELECT 'policies', count(*) FROM policies
UNION ALL SELECT 'claims', count(*) FROM claims
UNION ALL SELECT 'premium_payments', count(*) FROM premium_payments
UNION ALL SELECT 'claim_feed', count(*) FROM claim_feed
