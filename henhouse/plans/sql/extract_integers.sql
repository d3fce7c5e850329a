-- Ring numbers repaired to the first run of digits.
SELECT DISTINCT row_no, ring_1, ring_2,
  CAST(nullif(regexp_extract(ring_1, '([0-9]+)', 1), '') AS BIGINT) AS ring_1_int,
  CAST(nullif(regexp_extract(ring_2, '([0-9]+)', 1), '') AS BIGINT) AS ring_2_int
FROM weighings
