-- Dosing start, end and duration of every feed phase of each study.
WITH
mk AS (
  SELECT source_file, list_sort(list(DISTINCT row_no)) AS m FROM protocol_cells
  WHERE col_no = 0 AND regexp_replace(value, '^[\t\n\x0B\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') = 'Essai n°' GROUP BY 1
),
code AS (SELECT c.source_file, c.value AS study_code FROM protocol_cells c JOIN mk
         ON c.source_file = mk.source_file AND c.row_no = mk.m[1] WHERE c.col_no = 1),
b AS (
  SELECT DISTINCT c.source_file, code.study_code, c.row_no, c.col_no, c.value
  FROM protocol_cells c JOIN mk USING (source_file) LEFT JOIN code USING (source_file)
  WHERE len(mk.m) < 2 OR c.row_no < mk.m[2]
),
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
  FROM (SELECT study_code FROM b) WHERE study_code IS NOT NULL
),
labels AS (SELECT source_file, row_no, regexp_replace(value, '^[\t\n\x0B\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS label FROM b WHERE col_no = 0),
dates_row AS (SELECT source_file, min(row_no) AS dr FROM labels WHERE label = 'Dates' GROUP BY 1),
dated AS (
  SELECT c.source_file, c.study_code, c.row_no, l.label,
         coalesce(TRY_CAST(regexp_replace(c.value, '^[\t\n\x0B\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS DATE), TRY_CAST(TRY_CAST(regexp_replace(c.value, '^[\t\n\x0B\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS TIMESTAMP) AS DATE)) AS d
  FROM b c JOIN dates_row r ON c.source_file = r.source_file
  LEFT JOIN labels l ON l.source_file = c.source_file AND l.row_no = c.row_no
  WHERE c.col_no = 1 AND c.row_no > r.dr
),
m AS (SELECT *, lag(d) OVER (PARTITION BY source_file ORDER BY row_no) AS prev FROM dated WHERE d IS NOT NULL)
SELECT ids.study_id AS STUDYID, m.label AS phase, strftime(prev, '%Y-%m-%d') AS DOSSTDTC,
       strftime(d, '%Y-%m-%d') AS DOSENDTC, 'P' || CAST(date_diff('day', prev, d) AS VARCHAR) || 'D' AS DOSDUR
FROM m JOIN ids USING (study_code) WHERE regexp_full_match(m.label, 'P[0-9]+')
