-- Temporary key of every ringed bird mapped to its ring-based key.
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
w AS (SELECT DISTINCT ids.study_id, pen, row_no, arm, weigh_date,
             CASE WHEN regexp_matches(ring_2, '(?i)mort|remplacant') THEN NULL ELSE ring_2 END AS r2,
             CASE WHEN regexp_matches(ring_1, '(?i)mort|remplacant') THEN NULL ELSE ring_1 END AS r1
      FROM weighings JOIN ids USING (study_code)),
x AS (SELECT *, coalesce(r2, r1) AS ring FROM w WHERE coalesce(r2, r1) IS NOT NULL),
g AS (SELECT study_id, pen, ring, arg_min(arm, row_no) FILTER (WHERE arm IS NOT NULL) AS arm,
             min(weigh_date) AS first_date FROM x GROUP BY 1, 2, 3),
n AS (SELECT *, row_number() OVER (PARTITION BY study_id, pen, first_date
                                   ORDER BY arm ASC NULLS LAST, ring COLLATE C) AS n,
             study_id || '_S01_' || printf('%03d', pen) AS pool FROM g)
SELECT 'SI' AS DOMAIN, study_id AS STUDYID, pool AS EUPOOLID,
       pool || '_' || printf('%05d', n) || 'T' AS USUBJID, pool || '_' || printf('%05d', n) || 'T' AS OSUBJID,
       pool || '_' || CASE WHEN regexp_full_match(ring, '[0-9]+') AND length(ring) < 5
                           THEN lpad(ring, 5, '0') ELSE ring END AS NSUBJID
FROM n
