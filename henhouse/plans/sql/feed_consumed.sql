-- Feed eaten per pen and period, restated over the raw tables.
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
pp AS (
  SELECT DISTINCT ids.study_id, pen, period,
    coalesce(list_sum(list_transform(feed_start, lambda x: coalesce(x, 0.0))), 0.0)
      + coalesce(list_sum(list_transform(top_ups, lambda x: coalesce(x, 0.0))), 0.0)
      - coalesce(list_sum(list_transform(feed_end, lambda x: coalesce(x, 0.0))), 0.0) AS feed_in
  FROM pen_periods JOIN ids USING (study_code)
),
d AS (SELECT DISTINCT ids.study_id, pen, period, row_no, dead_feed FROM deaths JOIN ids USING (study_code)),
df AS (SELECT study_id, pen, period, coalesce(sum(dead_feed), 0.0) AS dead_feed FROM d GROUP BY 1, 2, 3)
SELECT study_id, pen, period, feed_in - coalesce(df.dead_feed, 0.0) AS feed
FROM pp LEFT JOIN df USING (study_id, pen, period)
