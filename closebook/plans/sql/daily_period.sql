-- The daily period of each business date on which payments were loaded.
WITH bounded AS (
    SELECT DISTINCT timezone('America/Chicago', loaded_at)::DATE AS run_date,
           run_date - INTERVAL 7 HOUR AS start_time,
           start_time + INTERVAL 1 DAY AS end_exclusive
    FROM payments
)
SELECT run_date, end_exclusive::DATE AS due_date, start_time,
       end_exclusive - INTERVAL 1 SECOND AS end_time, end_exclusive
FROM bounded
