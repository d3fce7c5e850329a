-- Canonical id, year, project and order of compact study codes.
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
  FROM (SELECT study_code FROM pens UNION SELECT study_code FROM pen_periods UNION SELECT study_code FROM deaths UNION SELECT study_code FROM weighings UNION SELECT study_code FROM pen_weights UNION SELECT study_code FROM registry) WHERE study_code IS NOT NULL
)
SELECT study_code, study_id,
       CAST(2000 + CAST(regexp_extract(trim(study_code), '^([0-9]{2})', 1) AS INTEGER) AS INTEGER) AS year,
       regexp_extract(trim(study_code), '^[0-9]{2}([A-Z]+)', 1) AS project,
       printf('%03d', CAST(regexp_extract(trim(study_code), '([0-9]+)$', 1) AS BIGINT)) AS "order"
FROM ids
WHERE regexp_full_match(trim(study_code), '[0-9]{2}[A-Z]+[0-9]+')
