-- Birds alive at the start and end of each pen period, restated over the raw tables.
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
  FROM (SELECT study_code FROM pen_periods UNION SELECT study_code FROM deaths) WHERE study_code IS NOT NULL
),
pp AS (SELECT DISTINCT ids.study_id, pen, period, n_initial FROM pen_periods JOIN ids USING (study_code)),
d AS (SELECT DISTINCT ids.study_id, pen, period, row_no, death_day, post_weighing_weight
      FROM deaths JOIN ids USING (study_code)),
ms AS (SELECT study_id, pen, period, count(death_day) AS removed,
              count(death_day) - count(post_weighing_weight) AS died FROM d GROUP BY 1, 2, 3),
first_n AS (SELECT study_id, pen, min(period) AS p FROM pp WHERE n_initial IS NOT NULL GROUP BY 1, 2),
n0 AS (SELECT pp.study_id, pp.pen, pp.n_initial AS n0 FROM pp JOIN first_n f
       ON pp.study_id = f.study_id AND pp.pen = f.pen AND pp.period = f.p),
keys AS (SELECT DISTINCT study_id, pen, period FROM pp),
p AS (SELECT k.*, coalesce(ms.removed, 0) AS removed, coalesce(ms.died, 0) AS died, n0.n0
      FROM keys k LEFT JOIN ms USING (study_id, pen, period) LEFT JOIN n0 USING (study_id, pen)),
h AS (SELECT *, n0 - coalesce(sum(removed) OVER (PARTITION BY study_id, pen ORDER BY period
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS n_start FROM p)
SELECT study_id, pen, period, CAST(n_start AS BIGINT) AS n_start, CAST(n_start - died AS BIGINT) AS n_end,
       CAST(removed AS BIGINT) AS removed, CAST(died AS BIGINT) AS died
FROM h
