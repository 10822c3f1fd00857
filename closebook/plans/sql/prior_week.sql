-- The Thursday-to-Wednesday week that ends on or before each request's clock.
WITH clocks AS (
    SELECT request_id, timezone('America/Chicago', submitted_at) AS clock,
           date_trunc('week', clock - INTERVAL 2 DAY)::DATE + 2 + clock::TIME AS end_time
    FROM report_requests
)
SELECT request_id, clock, end_time - INTERVAL 6 DAY AS start_time, end_time FROM clocks
