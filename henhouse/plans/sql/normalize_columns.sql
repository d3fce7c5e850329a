-- Normalised column name of every entry-sheet header: accents and other non-ASCII dropped,
-- spaces to underscores, lower case (compatibility spaces and superscript digits read as NFKD does).
WITH h AS (SELECT DISTINCT source_file, col_no, value AS header FROM entry_cells
           WHERE sheet = 'Saisie' AND row_no = 1),
k AS (SELECT *, translate(regexp_replace(header, '[\x{00A0}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]', ' ', 'g'), '¹²³', '123') AS compat FROM h)
SELECT source_file, col_no, header,
       lower(replace(regexp_replace(strip_accents(compat), '[^\x00-\x7F]', '', 'g'), ' ', '_')) AS name
FROM k
