-- Periods of every entry sheet from its per-bird live-weight headers.
WITH
h AS (SELECT DISTINCT source_file, col_no, value AS header FROM entry_cells
      WHERE sheet = 'Saisie' AND row_no = 1),
t AS (SELECT *, regexp_replace(header, '^[\t\n\x0B\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS t FROM h)
SELECT DISTINCT source_file,
       CAST(coalesce(TRY_CAST(nullif(regexp_extract(header, '\bP([0-9]+)\b', 1), '') AS INTEGER), 0) AS INTEGER)
         AS period
FROM h WHERE contains(header, 'PV indiv')
