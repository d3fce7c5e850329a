-- Registry parameters of the loaded studies, with a species row for studies the registry lacks.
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
  FROM (SELECT study_code FROM registry UNION SELECT study_code FROM pens) WHERE study_code IS NOT NULL
),
labels_ts AS (SELECT parmcd, arg_max(parm, row_no) AS parm FROM code_list WHERE domain = 'TS' GROUP BY 1),
r AS (
  SELECT ids.study_id, registry.*,
         string_split(trim(replace(CASE WHEN contains(parent, '-') THEN substr(parent, instr(parent, '-') + 1)
                                        ELSE parent END, '-', ' ')), ' ') AS words
  FROM registry JOIN ids USING (study_code)
),
v AS (
  SELECT study_id, row_no, code, regexp_replace(val, '[\r\n]', '', 'g') AS val FROM r, LATERAL (VALUES
    ('STDIR', director), ('STTECHMA', technical_lead), ('SPECIES', species), ('SSSBTYP', trial_type),
    ('TSTFNAM', location), ('STITLE', description),
    ('BUILDNUM', CASE WHEN parent IS NOT NULL THEN 'Bâtiment ' || array_to_string(words[1:2], '') END),
    ('ROOMNUM', CASE WHEN parent IS NOT NULL THEN trim(array_to_string(words[3:], ' ')) END)) AS t(code, val)
),
params AS (
  SELECT study_id AS STUDYID, 'TS' AS DOMAIN,
         CAST(row_number() OVER (PARTITION BY study_id, code ORDER BY row_no) AS INTEGER) AS TSSEQ,
         code AS TSPARMCD, labels_ts.parm AS TSPARM, val AS TSVAL
  FROM v LEFT JOIN labels_ts ON labels_ts.parmcd = v.code
),
loaded AS (SELECT DISTINCT ids.study_id FROM pens JOIN ids USING (study_code)),
known AS (SELECT DISTINCT ids.study_id FROM registry JOIN ids USING (study_code))
SELECT * FROM params WHERE STUDYID IN (SELECT study_id FROM loaded)
UNION ALL
SELECT l.study_id, 'TS', 1, 'SPECIES', labels_ts.parm, 'Poulet'
FROM loaded l LEFT JOIN labels_ts ON labels_ts.parmcd = 'SPECIES'
WHERE l.study_id NOT IN (SELECT study_id FROM known)
