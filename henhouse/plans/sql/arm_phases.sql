-- One feed-phase row per arm and dated phase of every protocol.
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
labels AS (SELECT source_file, row_no, regexp_replace(value, '^[\t\n\x0B\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS label FROM b WHERE col_no = 0),
dates_row AS (SELECT source_file, min(row_no) AS dr FROM labels WHERE label = 'Dates' GROUP BY 1),
width AS (SELECT b.source_file, max(b.col_no) AS w FROM b JOIN labels l
          ON b.source_file = l.source_file AND b.row_no = l.row_no WHERE l.label = 'Régimes' GROUP BY 1),
grid_rows AS (SELECT l.source_file, l.row_no, l.label, unnest(range(1, w.w + 1)) AS col_no
              FROM labels l JOIN width w USING (source_file) LEFT JOIN dates_row d USING (source_file)
              WHERE d.dr IS NULL OR l.row_no < d.dr),
dense AS (SELECT r.*, c.value AS own FROM grid_rows r LEFT JOIN b c
          ON c.source_file = r.source_file AND c.row_no = r.row_no AND c.col_no = r.col_no AND c.col_no >= 1),
filled AS (SELECT *, last_value(own IGNORE NULLS) OVER (PARTITION BY source_file, row_no ORDER BY col_no
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS value FROM dense),
arms AS (SELECT source_file, col_no, arg_min_null(value, row_no) AS arm FROM filled
         WHERE label = 'Régimes' GROUP BY 1, 2),
codes AS (SELECT DISTINCT source_file, study_code FROM b),
attrs AS (
  SELECT f.source_file, codes.study_code, f.label, f.col_no, arms.arm, f.value,
         row_number() OVER (PARTITION BY f.source_file, f.label, f.col_no ORDER BY f.row_no) AS rk
  FROM filled f LEFT JOIN arms USING (source_file, col_no) LEFT JOIN codes USING (source_file)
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
dated AS (
  SELECT c.source_file, c.study_code, c.row_no, l.label,
         coalesce(TRY_CAST(regexp_replace(c.value, '^[\t\n\x0B\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS DATE), TRY_CAST(TRY_CAST(regexp_replace(c.value, '^[\t\n\x0B\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS TIMESTAMP) AS DATE)) AS d
  FROM b c JOIN dates_row r ON c.source_file = r.source_file
  LEFT JOIN labels l ON l.source_file = c.source_file AND l.row_no = c.row_no
  WHERE c.col_no = 1 AND c.row_no > r.dr
),
arm_list AS (SELECT DISTINCT source_file, regexp_replace(value, '^[\t\n\x0B\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS arm FROM attrs
         WHERE rk = 1 AND label = 'Régimes' AND value IS NOT NULL),
ph AS (SELECT DISTINCT source_file, study_code, label FROM dated
       WHERE d IS NOT NULL AND regexp_full_match(label, 'P[0-9]+'))
SELECT DISTINCT ids.study_id AS STUDYID, 'T' || arms.arm AS ARMCD, 'TFP' AS TAPARMCD, ph.label AS TAVAL
FROM arm_list arms JOIN ph USING (source_file) JOIN ids ON ids.study_code = ph.study_code
