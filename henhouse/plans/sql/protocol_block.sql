-- Cells of the first block of every protocol grid, tagged with the study code.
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
)
SELECT source_file, study_code, row_no, col_no, value FROM b
