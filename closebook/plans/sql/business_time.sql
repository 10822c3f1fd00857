-- Each payment's load instant as Chicago wall time.
SELECT DISTINCT payment_id, timezone('America/Chicago', loaded_at) AS local_time,
       local_time::DATE AS business_date,
       date_sub('minute', timezone('UTC', loaded_at), local_time)::INT AS offset_minutes
FROM payments
