-- One feed-weight record per pen period and feed list slot.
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
  FROM (SELECT study_code FROM pen_periods) WHERE study_code IS NOT NULL
),
pp AS (SELECT DISTINCT ids.study_id, pen, period, end_date, feed_start, feed_end, top_ups
       FROM pen_periods JOIN ids USING (study_code)),
recs AS (
  SELECT study_id, pen, period, end_date, 'FSGWF' AS code, unnest(generate_series(1, len(feed_start))) AS slot,
         unnest(feed_start) AS value FROM pp WHERE feed_start IS NOT NULL AND len(feed_start) > 0
  UNION ALL
  SELECT study_id, pen, period, end_date, 'FEGWF', unnest(generate_series(1, len(feed_end))),
         unnest(feed_end) FROM pp WHERE feed_end IS NOT NULL AND len(feed_end) > 0
  UNION ALL
  SELECT study_id, pen, period, end_date, 'FEEDNET', unnest(generate_series(1, len(top_ups))),
         unnest(top_ups) FROM pp WHERE top_ups IS NOT NULL AND len(top_ups) > 0
)
SELECT study_id AS STUDYID, study_id || '_S01_' || printf('%03d', pen) AS EUPOOLID, period,
       CASE WHEN code = 'FEEDNET' THEN 'FEEDNET ' || CAST(slot AS VARCHAR) ELSE code END AS FWTESTCD,
       CAST(slot AS INTEGER) AS slot, value, strftime(end_date, '%Y-%m-%d') AS FWDTC
FROM recs
