-- Rows within the last second before a cut-off.
WITH timed AS (
    SELECT 'payments' AS source_table, paid_at AS moment, amount
    FROM (SELECT DISTINCT * FROM payments)
    UNION ALL
    SELECT 'claim_transactions', booked_at, amount FROM (SELECT DISTINCT * FROM claim_transactions)
),
fractional AS (
    SELECT *, date_trunc('second', moment) + INTERVAL 1 SECOND AS cutoff,
           unnest(['daily', 'weekly', 'monthly']) AS schedule_type
    FROM timed
    WHERE moment > date_trunc('second', moment)
)
SELECT source_table, schedule_type, cutoff::DATE AS run_date, count(*) AS lost_rows,
       coalesce(sum(amount), 0)::DECIMAL(22, 2) AS lost_amount
FROM fractional
WHERE CASE schedule_type
          WHEN 'daily' THEN cutoff::TIME = '17:00:00'
          WHEN 'weekly' THEN cutoff::TIME = '00:00:00' AND isodow(cutoff) = 6
          ELSE cutoff::TIME = '00:00:00' AND day(cutoff) = 1 END
GROUP BY ALL
