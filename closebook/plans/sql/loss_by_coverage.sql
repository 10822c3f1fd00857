-- Each monthly run's losses by coverage and territory, with subtotals.
WITH placed AS (
    SELECT (date_trunc('month', booked_at) + INTERVAL 1 MONTH)::DATE AS run_date,
           unnest(['detail', 'coverage', 'territory', 'total']) AS level,
           coalesce(typecode, 'unknown') AS code, coalesce(territory, 'unknown') AS area,
           claim_id, amount
    FROM (SELECT DISTINCT * FROM claim_transactions)
    LEFT JOIN coverage_types USING (coverage_type_id)
    LEFT JOIN claims USING (claim_id)
    LEFT JOIN policyholders USING (customer_id)
    WHERE booked_at IS NOT NULL
)
SELECT run_date, level,
       CASE WHEN level IN ('detail', 'coverage') THEN code ELSE 'all' END AS typecode,
       CASE WHEN level IN ('detail', 'territory') THEN area ELSE 'all' END AS territory,
       count(*) AS losses, count(DISTINCT claim_id) AS claim_count,
       coalesce(sum(amount), 0)::DECIMAL(22, 2) AS loss_amount
FROM placed
GROUP BY ALL
