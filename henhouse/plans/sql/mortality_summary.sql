-- Death totals per pen and period.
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
  FROM (SELECT study_code FROM deaths) WHERE study_code IS NOT NULL
),
d AS (SELECT DISTINCT ids.study_id, deaths.* EXCLUDE (study_code) FROM deaths JOIN ids USING (study_code))
SELECT study_id, pen, period, count(death_day) AS removed,
       count(death_day) - count(post_weighing_weight) AS died,
       count(post_weighing_weight) AS n_post,
       coalesce(sum(post_weighing_weight), 0.0) AS wt_post,
       coalesce(sum(dead_weight), 0.0) AS dead_weight, coalesce(sum(dead_feed), 0.0) AS dead_feed
FROM d GROUP BY 1, 2, 3
