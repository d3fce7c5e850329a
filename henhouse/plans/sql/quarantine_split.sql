-- Weighings that fail the ring rules, with their repaired rings and reasons.
WITH
w AS (SELECT DISTINCT * FROM weighings),
c AS (SELECT *, TRY_CAST(nullif(regexp_extract(ring_1, '([0-9]+)', 1), '') AS BIGINT) AS r1,
             CASE WHEN regexp_matches(ring_2, '^\s*[+-]?[0-9]+(\.0*)?\s*$')
                  THEN CAST(CAST(trim(ring_2) AS DECIMAL(38, 6)) AS BIGINT) END AS r2 FROM w),
t AS (SELECT *, CASE WHEN ring_2 IS NOT NULL AND r2 IS NULL THEN 'Type error in ring_2: ' || ring_2 END AS reason
      FROM c)
SELECT study_code, pen, animal_no, period, row_no, r1 AS ring_1, r2 AS ring_2, reason AS fail_reason
FROM t WHERE reason IS NOT NULL
