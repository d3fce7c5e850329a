-- Period of every repeated crate-tare header of the entry sheets.
WITH
h AS (SELECT DISTINCT source_file, col_no, value AS header FROM entry_cells
      WHERE sheet = 'Saisie' AND row_no = 1),
t AS (SELECT *, regexp_replace(header, '^[\t\n\x0B\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS t FROM h),
c AS (SELECT source_file, col_no, CAST(regexp_extract(t, '^Tare caisse ([0-9]+)$', 1) AS INTEGER) AS crate,
             CAST(row_number() OVER (PARTITION BY source_file, header ORDER BY col_no) AS INTEGER) AS k
      FROM t WHERE regexp_full_match(t, 'Tare caisse [0-9]+'))
SELECT source_file, col_no, crate, k, CAST(k + CASE WHEN crate = 3 THEN 2 ELSE 0 END AS INTEGER) AS period
FROM c
