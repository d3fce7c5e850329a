-- Trial-summary design parameters of every study, from its pen list.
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
v AS (
  SELECT study_id, code, val FROM s, LATERAL (VALUES
    ('NUMEU', CAST(numeu AS VARCHAR)),
    ('SPLANSUB', CAST(CAST(splansub AS BIGINT) AS VARCHAR)),
    ('NUMANIEU', CAST(CAST(floor(mean_n) AS BIGINT) AS VARCHAR)),
    ('NUMEUARM', CASE WHEN blocks > 0 THEN CAST(CAST(floor(numeu / blocks) AS BIGINT) AS VARCHAR) END),
    ('SBSTRAIN', sbstrain),
    ('STRAIN', split_part(sbstrain, ' ', 1)),
    ('SSTYP', 'Croissance'), ('SRANDOM', 'Y'), ('TFCNTRY', 'FRA'), ('TSTFLOC', 'Site 1'),
    ('AGE', '1'), ('AGEU', 'JOURS')) AS t(code, val)
)
SELECT study_id AS STUDYID, 'TS' AS DOMAIN, 1 AS TSSEQ, code AS TSPARMCD, labels.parm AS TSPARM, val AS TSVAL
FROM v LEFT JOIN labels ON labels.parmcd = v.code
