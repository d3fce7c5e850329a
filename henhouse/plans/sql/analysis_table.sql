-- Phase rows and span rows of every pen, with the study of each pen.
WITH gp AS (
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
  ),
  first_p AS (SELECT study_id, pen, min(period) AS p FROM h2 GROUP BY 1, 2),
  base AS (
    SELECT pw.study_id, pw.pen, 0 AS period, h2.arm, h2.n_start, h2.n_end, pw.wt_total, pw.wt_bird
    FROM pw
    JOIN first_p f ON pw.study_id = f.study_id AND pw.pen = f.pen
    JOIN h2 ON h2.study_id = f.study_id AND h2.pen = f.pen AND h2.period = f.p
    WHERE pw.period = 0
  ),
  u AS (
    SELECT study_id, pen, period, arm, start_date, end_date, n_start, n_end, died, removed, wt_post,
           feed, wt_total_f AS wt_total, wt_bird_f AS wt_bird, TRUE AS real_row
    FROM w
    UNION ALL
    SELECT study_id, pen, 0, arm, NULL, NULL, n_start, n_end, NULL, NULL, 0.0, NULL, wt_total, wt_bird, FALSE
    FROM base
  ),
  c AS (
    SELECT *,
      wt_total - wt_bird * lead(coalesce(died, 0)) OVER pen_w - wt_post AS wt_corr,
      CASE WHEN real_row THEN coalesce(lag(end_date) OVER pen_w, start_date) END AS start_d,
      coalesce(date_diff('day', last_value(start_date IGNORE NULLS) OVER (PARTITION BY study_id, pen
               ORDER BY period ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), end_date), 0) + 1 AS age_end
    FROM u
    WINDOW pen_w AS (PARTITION BY study_id, pen ORDER BY period)
  ),
  g AS (
    SELECT *,
      wt_total - lag(wt_corr) OVER pen_w AS gain_total,
      wt_bird - lag(wt_bird) OVER pen_w AS gain_bird,
      coalesce(lag(age_end) OVER pen_w, 1) AS age_start
    FROM c
    WINDOW pen_w AS (PARTITION BY study_id, pen ORDER BY period)
  )
  SELECT study_id, pen, period, 'R' || CAST(arm AS VARCHAR) AS arm, start_d AS start_date, end_date,
         CAST(age_start AS INTEGER) AS age_start, CAST(age_end AS INTEGER) AS age_end,
         CAST(n_start AS BIGINT) AS n_start, CAST(n_end AS BIGINT) AS n_end,
         CAST(died AS BIGINT) AS died, CAST(removed AS BIGINT) AS removed,
         wt_total, wt_bird, wt_corr, gain_total, gain_bird,
         feed / nullif(gain_total, 0) AS fcr, feed / nullif(gain_total, 0) * gain_bird AS intake_bird
  FROM g
),
ph AS (
  SELECT period, study_id || '_S01_' || printf('%03d', pen) AS EUPOOLID,
         CASE WHEN period = 0 THEN 'Base' ELSE 'P' || CAST(period AS VARCHAR) END AS APHASE,
         age_start AS AGE_ST, age_end AS AGE_EN, n_start AS NUMST, n_end AS NUMEN,
         wt_bird AS BW_AVG, gain_bird AS BG_AVG, intake_bird AS FI_AVG, fcr AS IC
  FROM gp
),
pos AS (SELECT *, row_number() OVER (PARTITION BY EUPOOLID ORDER BY period) - 1 AS k,
               coalesce(AGE_ST, 0) AS a_st, coalesce(AGE_EN, 0) AS a_en, coalesce(NUMST, 0) AS n_st,
               coalesce(NUMEN, 0) AS n_en, coalesce(BW_AVG, 0.0) AS bw, coalesce(FI_AVG, 0.0) AS fi FROM ph),
pairs AS (SELECT a.EUPOOLID, a.APHASE || '|' || b.APHASE AS APHASE, a.k AS i, b.k AS j,
                 a.a_st, b.a_en, a.n_st, b.n_en, b.bw AS bw_j, b.bw - a.bw AS bg
          FROM pos a JOIN pos b ON a.EUPOOLID = b.EUPOOLID AND b.k >= a.k + 2),
sr AS (
  SELECT p.EUPOOLID, p.APHASE, CAST(p.a_st AS INTEGER) AS AGE_ST, CAST(p.a_en AS INTEGER) AS AGE_EN,
         CAST(p.n_st AS BIGINT) AS NUMST, CAST(p.n_en AS BIGINT) AS NUMEN, p.bw_j AS BW_AVG, p.bg AS BG_AVG,
         (SELECT sum(q.fi) FROM pos q WHERE q.EUPOOLID = p.EUPOOLID AND q.k > p.i AND q.k <= p.j) AS FI_AVG
  FROM pairs p
),
allr AS (
  SELECT EUPOOLID, APHASE, AGE_ST, AGE_EN, NUMST, NUMEN, BW_AVG, BG_AVG, FI_AVG, IC FROM ph
  UNION ALL
  SELECT EUPOOLID, APHASE, AGE_ST, AGE_EN, NUMST, NUMEN, BW_AVG, BG_AVG, FI_AVG,
         CASE WHEN BG_AVG <> 0 THEN FI_AVG / BG_AVG END FROM sr
)
SELECT split_part(EUPOOLID, '_', 1) AS STUDYID, * FROM allr
