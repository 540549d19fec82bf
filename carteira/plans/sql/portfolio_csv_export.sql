-- Data rows written per exported table: every row of each of the four tables.
SELECT 'policyholders' AS table_name, count(*) AS row_count FROM policyholders
UNION ALL SELECT 'policies', count(*) FROM policies
UNION ALL SELECT 'claims', count(*) FROM claims
UNION ALL SELECT 'premium_payments', count(*) FROM premium_payments
