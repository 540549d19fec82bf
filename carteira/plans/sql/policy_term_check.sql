-- Policies whose end date is missing or differs from start date plus one calendar year.
SELECT policy_id, status, start_date, end_date, (start_date + INTERVAL 1 YEAR)::DATE AS expected_end_date
FROM policies
WHERE end_date IS NULL OR end_date <> (start_date + INTERVAL 1 YEAR)::DATE
