-- The bank's and the books' side of each bank code, and how they differ.
WITH fields AS (
    SELECT *, string_split(raw_line, '|') AS field,
           CASE WHEN regexp_full_match(field[2], '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}Z')
                     AND field[2] NOT LIKE '0000%'
                THEN try_strptime(field[2], '%Y-%m-%dT%H:%M:%SZ') END AS settled_utc
    FROM bank_lines
),
checked AS (
    SELECT *,
           CASE WHEN len(field) <> 4 THEN 'bad_shape'
                WHEN field[1] = '' THEN 'bad_ref'
                WHEN settled_utc IS NULL THEN 'bad_time'
                WHEN NOT regexp_full_match(field[3], '-?\d{1,10}\.\d\d') THEN 'bad_amount'
                ELSE 'ok' END AS verdict
    FROM fields
),
bank AS (
    SELECT field[1] AS bank_ref, count(*) AS n, sum(TRY_CAST(field[3] AS DECIMAL(12, 2))) AS amount
    FROM (SELECT DISTINCT field FROM checked WHERE verdict = 'ok')
    GROUP BY ALL
),
book AS (
    SELECT bank_ref, count(*) AS n, sum(amount) AS amount,
           bool_or(lower(trim(pay_method, ' ')) = 'check') AS has_check
    FROM (SELECT DISTINCT * FROM payments)
    WHERE status = 'settled' AND bank_ref IS NOT NULL
    GROUP BY ALL
)
SELECT bank_ref,
       coalesce(bank.n, 0) AS bank_count, coalesce(bank.amount, 0)::DECIMAL(22, 2) AS bank_amount,
       coalesce(book.n, 0) AS book_count, coalesce(book.amount, 0)::DECIMAL(22, 2) AS book_amount,
       CASE WHEN book_count = 0 THEN 'bank_only'
            WHEN bank_count = 0 THEN 'book_only'
            WHEN bank_count > 1 OR book_count > 1 THEN 'ambiguous'
            WHEN bank_amount <> book_amount THEN 'amount_differs'
            ELSE 'matched' END AS outcome
FROM bank
FULL JOIN book USING (bank_ref)
WHERE bank.n > 0 OR has_check
