-- Bird weights rounded half up to two decimals on their shortest decimal text.
WITH w AS (SELECT DISTINCT row_no, weight FROM weighings)
SELECT row_no, weight,
       CAST(round(CAST(CAST(weight AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS weight_2dec
FROM w
