-- Study dimension: design values per study, year, name and a stable index.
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
  FROM (SELECT study_code FROM pens) WHERE study_code IS NOT NULL
),
labels AS (SELECT parmcd, arg_max(parm, row_no) AS parm FROM code_list WHERE domain = 'TS' GROUP BY 1),
p AS (SELECT DISTINCT ids.study_id, pens.* EXCLUDE (study_code) FROM pens JOIN ids USING (study_code)),
s AS (
  SELECT study_id, count(pen) AS numeu, sum(n_initial) AS splansub, avg(n_initial) AS mean_n,
         count(DISTINCT block) AS blocks,
         arg_min(sex, row_no) FILTER (WHERE sex IS NOT NULL) AS sbstrain
  FROM p GROUP BY 1
),
d AS (
  SELECT study_id AS STUDYID, split_part(sbstrain, ' ', 1) AS STRAIN, replace(sbstrain, 'Mâles', '') AS SBSTRAIN,
         '1' AS AGE, 'JOURS' AS AGEU, CAST(CAST(floor(mean_n) AS BIGINT) AS VARCHAR) AS NUMANIEU,
         CAST(numeu AS VARCHAR) AS NUMEU,
         CASE WHEN blocks > 0 THEN CAST(CAST(floor(numeu / blocks) AS BIGINT) AS VARCHAR) END AS NUMEUARM,
         'Croissance' AS SSTYP, TRY_CAST(split_part(study_id, '-', 1) AS INTEGER) AS YEAR,
         split_part(study_id, '-', 2) AS Study_name, TRY_CAST(split_part(study_id, '-', 3) AS BIGINT) AS ord
  FROM s
)
SELECT STUDYID, STRAIN, SBSTRAIN, AGE, AGEU, NUMANIEU, NUMEU, NUMEUARM, SSTYP, YEAR, Study_name,
       CAST(row_number() OVER (ORDER BY YEAR NULLS FIRST, Study_name NULLS FIRST, ord NULLS FIRST, STUDYID) - 1 AS BIGINT)
         AS STUDY_idx
FROM d
