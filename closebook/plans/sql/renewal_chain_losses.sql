-- Each term's totals since its first, found by walking forward from the first terms.
WITH RECURSIVE booked AS (
    SELECT policy_id, sum(amount) AS amount
    FROM (SELECT DISTINCT * FROM claim_transactions)
    JOIN claims USING (claim_id)
    WHERE booked_at IS NOT NULL
    GROUP BY policy_id
),
terms AS (
    SELECT policy_id, prior_policy_id, coalesce(premium, 0)::DECIMAL(22, 2) AS premium,
           coalesce(amount, 0)::DECIMAL(22, 2) AS loss
    FROM policies
    LEFT JOIN booked USING (policy_id)
),
chains(policy_id, first_policy_id, term_no, chain_premium, chain_loss) AS (
    SELECT policy_id, policy_id, 1, premium, loss
    FROM terms
    WHERE prior_policy_id IS NULL OR prior_policy_id NOT IN (SELECT policy_id FROM policies)
    UNION ALL
    SELECT terms.policy_id, first_policy_id, term_no + 1, chain_premium + premium, chain_loss + loss
    FROM chains
    JOIN terms ON terms.prior_policy_id = chains.policy_id
)
SELECT policy_id, first_policy_id, term_no, chain_premium, chain_loss
FROM policies
LEFT JOIN chains USING (policy_id)
