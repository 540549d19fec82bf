-- Row count and NULL count of every column of the four portfolio tables.
SELECT 'policyholders' AS table_name, 'customer_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE customer_id IS NULL) AS null_count FROM policyholders
UNION ALL
SELECT 'policyholders' AS table_name, 'name' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE name IS NULL) AS null_count FROM policyholders
UNION ALL
SELECT 'policyholders' AS table_name, 'state' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE state IS NULL) AS null_count FROM policyholders
UNION ALL
SELECT 'policyholders' AS table_name, 'segment' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE segment IS NULL) AS null_count FROM policyholders
UNION ALL
SELECT 'policyholders' AS table_name, 'signup_date' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE signup_date IS NULL) AS null_count FROM policyholders
UNION ALL
SELECT 'policyholders' AS table_name, 'risk_score' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE risk_score IS NULL) AS null_count FROM policyholders
UNION ALL
SELECT 'policies' AS table_name, 'policy_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE policy_id IS NULL) AS null_count FROM policies
UNION ALL
SELECT 'policies' AS table_name, 'customer_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE customer_id IS NULL) AS null_count FROM policies
UNION ALL
SELECT 'policies' AS table_name, 'line' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE line IS NULL) AS null_count FROM policies
UNION ALL
SELECT 'policies' AS table_name, 'annual_premium' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE annual_premium IS NULL) AS null_count FROM policies
UNION ALL
SELECT 'policies' AS table_name, 'sum_insured' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE sum_insured IS NULL) AS null_count FROM policies
UNION ALL
SELECT 'policies' AS table_name, 'start_date' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE start_date IS NULL) AS null_count FROM policies
UNION ALL
SELECT 'policies' AS table_name, 'status' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE status IS NULL) AS null_count FROM policies
UNION ALL
SELECT 'policies' AS table_name, 'end_date' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE end_date IS NULL) AS null_count FROM policies
UNION ALL
SELECT 'claims' AS table_name, 'claim_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE claim_id IS NULL) AS null_count FROM claims
UNION ALL
SELECT 'claims' AS table_name, 'policy_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE policy_id IS NULL) AS null_count FROM claims
UNION ALL
SELECT 'claims' AS table_name, 'cause' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE cause IS NULL) AS null_count FROM claims
UNION ALL
SELECT 'claims' AS table_name, 'claimed_amount' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE claimed_amount IS NULL) AS null_count FROM claims
UNION ALL
SELECT 'claims' AS table_name, 'occurred_on' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE occurred_on IS NULL) AS null_count FROM claims
UNION ALL
SELECT 'claims' AS table_name, 'status' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE status IS NULL) AS null_count FROM claims
UNION ALL
SELECT 'claims' AS table_name, 'resolution_days' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE resolution_days IS NULL) AS null_count FROM claims
UNION ALL
SELECT 'claims' AS table_name, 'paid_amount' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE paid_amount IS NULL) AS null_count FROM claims
UNION ALL
SELECT 'claims' AS table_name, 'reported_at' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE reported_at IS NULL) AS null_count FROM claims
UNION ALL
SELECT 'premium_payments' AS table_name, 'payment_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE payment_id IS NULL) AS null_count FROM premium_payments
UNION ALL
SELECT 'premium_payments' AS table_name, 'policy_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE policy_id IS NULL) AS null_count FROM premium_payments
UNION ALL
SELECT 'premium_payments' AS table_name, 'amount' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE amount IS NULL) AS null_count FROM premium_payments
UNION ALL
SELECT 'premium_payments' AS table_name, 'due_date' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE due_date IS NULL) AS null_count FROM premium_payments
UNION ALL
SELECT 'premium_payments' AS table_name, 'status' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE status IS NULL) AS null_count FROM premium_payments
UNION ALL
SELECT 'premium_payments' AS table_name, 'recorded_at' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE recorded_at IS NULL) AS null_count FROM premium_payments
