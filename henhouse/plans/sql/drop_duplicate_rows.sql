-- Death log without exact repeated rows.
SELECT DISTINCT * FROM deaths
