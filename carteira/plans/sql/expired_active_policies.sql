-- Policies labelled active whose end date has passed.
SELECT policy_id, customer_id, line, annual_premium, end_date,
       date_diff('day', end_date, current_date) AS days_past_end
FROM policies
WHERE status = 'Ativa' AND end_date IS NOT NULL AND end_date < current_date
