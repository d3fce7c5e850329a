-- Crate-based weights with individual weighings filling the gaps, and the source used.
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
  FROM (SELECT study_code FROM pen_periods UNION SELECT study_code FROM deaths UNION SELECT study_code FROM pen_weights) WHERE study_code IS NOT NULL
),
pp AS (
  SELECT DISTINCT ids.study_id, pen, period, arm, n_initial, start_date, end_date,
    coalesce(list_sum(list_transform(feed_start, lambda x: coalesce(x, 0.0))), 0.0)
      + coalesce(list_sum(list_transform(top_ups, lambda x: coalesce(x, 0.0))), 0.0)
      - coalesce(list_sum(list_transform(feed_end, lambda x: coalesce(x, 0.0))), 0.0) AS feed_in,
    CASE WHEN crate_gross IS NOT NULL THEN
      coalesce(list_sum(list_transform(crate_gross, lambda x: coalesce(x, 0.0))), 0.0)
      - coalesce(list_sum(list_transform(crate_tare, lambda x: coalesce(x, 0.0))), 0.0) END AS crate_total
  FROM pen_periods JOIN ids USING (study_code)
),
d AS (
  SELECT DISTINCT ids.study_id, pen, period, row_no, death_day, post_weighing_weight, dead_feed
  FROM deaths JOIN ids USING (study_code)
),
ms AS (
  SELECT study_id, pen, period, count(death_day) AS removed, count(post_weighing_weight) AS n_post,
         coalesce(sum(post_weighing_weight), 0.0) AS wt_post, coalesce(sum(dead_feed), 0.0) AS dead_feed
  FROM d GROUP BY 1, 2, 3
),
pw AS (SELECT DISTINCT ids.study_id, pen, period, wt_total, wt_bird FROM pen_weights JOIN ids USING (study_code)),
first_n AS (
  SELECT study_id, pen, min(period) AS p FROM pp WHERE n_initial IS NOT NULL GROUP BY 1, 2
),
n0 AS (
  SELECT pp.study_id, pp.pen, pp.n_initial AS n0 FROM pp JOIN first_n f
    ON pp.study_id = f.study_id AND pp.pen = f.pen AND pp.period = f.p
),
p AS (
  SELECT pp.*, coalesce(ms.removed, 0) AS removed,
         coalesce(ms.removed, 0) - coalesce(ms.n_post, 0) AS died,
         coalesce(ms.wt_post, 0.0) AS wt_post, pp.feed_in - coalesce(ms.dead_feed, 0.0) AS feed, n0.n0
  FROM pp LEFT JOIN ms USING (study_id, pen, period) LEFT JOIN n0 USING (study_id, pen)
),
h AS (
  SELECT *, n0 - coalesce(sum(removed) OVER (PARTITION BY study_id, pen ORDER BY period
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS n_start
  FROM p
),
h2 AS (
  SELECT *, n_start - died AS n_end, CASE WHEN crate_total <> 0 THEN crate_total END AS crate_t FROM h
),
w AS (
  SELECT h2.*, coalesce(crate_t, pw.wt_total) AS wt_total_f,
         coalesce(CASE WHEN n_end <> 0 THEN crate_t / n_end END, pw.wt_bird) AS wt_bird_f
  FROM h2 LEFT JOIN pw USING (study_id, pen, period)
)
SELECT study_id, pen, period, wt_total_f AS wt_total, wt_bird_f AS wt_bird,
       CASE WHEN crate_t IS NOT NULL THEN 'crate' WHEN pw.wt_total IS NOT NULL THEN 'weighing' END AS source_total,
       CASE WHEN crate_t IS NOT NULL AND n_end <> 0 THEN 'crate'
            WHEN pw.wt_bird IS NOT NULL THEN 'weighing' END AS source_bird
FROM w LEFT JOIN pw USING (study_id, pen, period)
