-- Claims rows whose date of loss falls outside the policy term.
SELECT c.claim_id, c.policy_id, c.occurred_on, c.status, p.start_date, p.end_date
FROM claims c JOIN policies p ON c.policy_id = p.policy_id
WHERE c.occurred_on < p.start_date OR (p.end_date IS NOT NULL AND c.occurred_on > p.end_date)
