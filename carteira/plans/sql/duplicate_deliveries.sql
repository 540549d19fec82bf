-- Claim and payment ids delivered more than once.
SELECT 'claims' AS table_name, claim_id AS id, count(*) AS copies
FROM claims GROUP BY claim_id HAVING count(*) > 1
UNION ALL
SELECT 'premium_payments', payment_id, count(*)
FROM premium_payments GROUP BY payment_id HAVING count(*) > 1
