-- Every payment with its policy's terms, as the values must come back from their cells.
SELECT payment_id, amount,
       date_trunc('second', timezone('America/Chicago', loaded_at)) AS loaded_local,
       nullif(substring(memo, 1, 32767), '') AS memo, term_start, autopay,
       CASE WHEN isfinite(driving_score) THEN driving_score END AS driving_score,
       CASE WHEN isinf(driving_score) THEN driving_score::VARCHAR END AS score_text,
       coverages
FROM (SELECT DISTINCT * FROM payments)
LEFT JOIN policies USING (policy_id)
