-- One row per policyholder combining policies, value, claims, defaults and lapse risk.
WITH c AS (
    SELECT policy_id, count(*) AS claims, sum(paid_amount::DECIMAL(18, 2)) AS paid
    FROM claims GROUP BY policy_id
), m AS (
    SELECT policy_id, max(due_date) AS last_due,
           count(*) FILTER (WHERE status = 'Inadimplente') AS defaulted
    FROM premium_payments GROUP BY policy_id
), per AS (
    SELECT p.customer_id,
           count(*) AS policy_count,
           count(*) FILTER (WHERE p.status = 'Ativa') AS active_policies,
           sum(p.annual_premium::DECIMAL(18, 2)) FILTER (WHERE p.status IN ('Ativa', 'Vencida')) AS ltv,
           sum(c.claims) AS claims, sum(c.paid) AS paid, sum(m.defaulted) AS defaulted,
           count(*) FILTER (WHERE p.status = 'Ativa' AND date_diff('day', m.last_due, current_date) > 60)
               AS lapse_policies
    FROM policies p
    LEFT JOIN c ON p.policy_id = c.policy_id
    LEFT JOIN m ON p.policy_id = m.policy_id
    GROUP BY p.customer_id
)
SELECT h.customer_id,
       coalesce(per.policy_count, 0) AS policy_count,
       coalesce(per.active_policies, 0) AS active_policies,
       round(per.ltv, 2)::DOUBLE AS ltv,
       coalesce(per.claims, 0)::BIGINT AS claim_count,
       round(coalesce(per.paid, 0), 2)::DOUBLE AS total_paid,
       coalesce(per.defaulted, 0)::BIGINT AS defaulted_payments,
       coalesce(per.lapse_policies, 0) AS lapse_policies
FROM policyholders h
LEFT JOIN per ON h.customer_id = per.customer_id
