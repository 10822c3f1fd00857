-- Each settlement line's verdict, with the typed fields of the good ones.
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
typed AS (
    SELECT line_id, field[1] AS bank_ref,
           timezone('America/Chicago', timezone('UTC', settled_utc)) AS settled_local,
           settled_local::DATE + (hour(settled_local) >= 17)::INT AS run_date,
           TRY_CAST(field[3] AS DECIMAL(12, 2)) AS amount, field[4] AS note
    FROM checked
    WHERE verdict = 'ok'
)
SELECT line_id, verdict, bank_ref, settled_local, run_date, amount, note
FROM checked
LEFT JOIN typed USING (line_id)
