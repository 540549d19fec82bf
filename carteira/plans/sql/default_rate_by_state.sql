-- Payment default rate per policyholder state.
SELECT h.state,
       count(DISTINCT h.customer_id) AS customers,
       count(*) AS payments,
       count(*) FILTER (WHERE m.status = 'Inadimplente') AS defaulted_payments,
       round((count(*) FILTER (WHERE m.status = 'Inadimplente')::DOUBLE / count(*) * 100)::DECIMAL(38, 10), 2)::DOUBLE
           AS default_rate_pct
FROM premium_payments m
JOIN policies p ON m.policy_id = p.policy_id
JOIN policyholders h ON p.customer_id = h.customer_id
GROUP BY h.state
