-- Rows, pens, birds, periods and null weights per study.
WITH
ids AS MATERIALIZED (
  SELECT DISTINCT study_code, CASE
    WHEN regexp_full_match(trim(study_code), '[0-9]+-[0-9]+-[^-\s]+') THEN
      CASE length(split_part(trim(study_code), '-', 1))
        WHEN 4 THEN split_part(trim(study_code), '-', 1)
        WHEN 2 THEN '20' || split_part(trim(study_code), '-', 1)
        ELSE '200' || split_part(trim(study_code), '-', 1) END
      || '-' || split_part(trim(study_code), '-', 3)
      || '-' || printf('%03d', CAST(split_part(trim(study_code), '-', 2) AS BIGINT))
    WHEN regexp_full_match(trim(study_code), '[0-9]{2}[A-Z]+[0-9]+') THEN
      '20' || regexp_extract(trim(study_code), '^([0-9]{2})', 1)
      || '-' || regexp_extract(trim(study_code), '^[0-9]{2}([A-Z]+)', 1)
      || '-' || printf('%03d', CAST(regexp_extract(trim(study_code), '([0-9]+)$', 1) AS BIGINT))
    ELSE trim(study_code)
  END AS study_id
  FROM (SELECT study_code FROM weighings) WHERE study_code IS NOT NULL
),
w AS (SELECT DISTINCT ids.study_id, weighings.* EXCLUDE (study_code) FROM weighings JOIN ids USING (study_code))
SELECT study_id, count(DISTINCT row_no) AS n_rows, count(DISTINCT pen) AS n_pens,
       count(DISTINCT (pen, animal_no)) AS n_birds, count(DISTINCT period) AS n_periods,
       count(*) FILTER (WHERE weight IS NULL) AS n_null_weight
FROM w GROUP BY 1
