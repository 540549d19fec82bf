WITH lost AS (
    SELECT DISTINCT c.claim_id, c.policy_id, c.occurred_on, p.customer_id, p.line
    FROM claims c JOIN policies p USING (policy_id)
    WHERE c.occurred_on < p.start_date OR c.occurred_on > p.end_date
)
SELECT l.claim_id, l.policy_id, l.occurred_on, count(q.policy_id) AS policies_in_force,
       first(q.policy_id ORDER BY q.start_date DESC, q.policy_id) AS policy_in_force
FROM lost l
LEFT JOIN policies q
    ON q.customer_id = l.customer_id AND q.line = l.line AND q.start_date <= l.occurred_on
    AND (q.end_date IS NULL OR q.end_date >= l.occurred_on)
GROUP BY l.claim_id, l.policy_id, l.occurred_on
