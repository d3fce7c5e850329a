-- TS code to label, the entry with the highest row number winning.
SELECT parmcd, arg_max(parm, row_no) AS parm FROM code_list WHERE domain = 'TS' GROUP BY 1
