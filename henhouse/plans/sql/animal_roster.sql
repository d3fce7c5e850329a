-- One row per bird: first treatment, arm and birth date, earliest weighing date.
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
w AS (SELECT DISTINCT ids.study_id, pen, animal_no, row_no, treatment, arm, birth_date, weigh_date
      FROM weighings JOIN ids USING (study_code) WHERE pen IS NOT NULL AND animal_no IS NOT NULL)
SELECT study_id, pen, animal_no,
       arg_min(treatment, row_no) FILTER (WHERE treatment IS NOT NULL) AS treatment,
       arg_min(arm, row_no) FILTER (WHERE arm IS NOT NULL) AS arm,
       arg_min(birth_date, row_no) FILTER (WHERE birth_date IS NOT NULL) AS birth_date,
       min(weigh_date) AS first_date
FROM w GROUP BY 1, 2, 3
