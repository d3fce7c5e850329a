-- Body cells of every sheet with the header of their column.
WITH e AS (SELECT DISTINCT * FROM entry_cells),
h AS (SELECT source_file, sheet, col_no, regexp_replace(value, '^[\t\n\x0B\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS header FROM e WHERE row_no = 1)
SELECT e.source_file, e.sheet, e.row_no, e.col_no, h.header, e.value
FROM e JOIN h ON e.source_file = h.source_file AND e.sheet = h.sheet AND e.col_no = h.col_no
WHERE e.row_no > 1 AND h.header IS NOT NULL
