-- Period and canonical name of every repeated top-up header of the entry sheets.
WITH
h AS (SELECT DISTINCT source_file, col_no, value AS header FROM entry_cells
      WHERE sheet = 'Saisie' AND row_no = 1),
t AS (SELECT *, regexp_replace(header, '^[\t\n\x0B\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\t\n\x0B\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS t FROM h),
f AS (
  SELECT *, bool_or(starts_with(t, 'apport') AND col_no < marker) OVER (PARTITION BY source_file) AS lower_before,
         bool_or(starts_with(t, 'apport')) OVER (PARTITION BY source_file) AS any_lower
  FROM (SELECT *, min(CASE WHEN t = 'Consommation brut P1' THEN col_no END)
                    OVER (PARTITION BY source_file) AS marker FROM t)
),
u AS (
  SELECT *, CAST(regexp_extract(t, '^(?:Apport|apport sac) ([0-9]+)$', 1) AS INTEGER) AS n,
         CAST(row_number() OVER (PARTITION BY source_file, header ORDER BY col_no) AS INTEGER) AS k
  FROM f WHERE regexp_full_match(t, '(?:Apport|apport sac) [0-9]+')
)
SELECT source_file, col_no, n, k,
       CAST(k + CASE WHEN lower_before THEN 0 ELSE 1 END
              + CASE WHEN any_lower THEN CASE WHEN n = 3 THEN 1 WHEN n >= 4 THEN 2 ELSE 0 END
                     ELSE CASE WHEN n >= 4 THEN 1 ELSE 0 END END AS INTEGER) AS period,
       'Apport ' || CAST(n AS VARCHAR) AS name
FROM u
