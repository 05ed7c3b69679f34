SELECT schoolid, student_number, assm_name, assm_week, assm_type, custom_code, standard_description,
       pc AS percent_correct,
       CASE WHEN pc >= 90 AND pc <= 100 THEN '[90,100]' WHEN pc >= 80 AND pc < 90 THEN '[80,90)'
            WHEN pc >= 70 AND pc < 80 THEN '[70,80)' WHEN pc >= 60 AND pc < 70 THEN '[60,70)'
            WHEN pc >= 0 AND pc < 60 THEN '[0,60)' END AS band,
       CASE WHEN pc >= 90 AND pc <= 100 THEN 5 WHEN pc >= 80 AND pc < 90 THEN 4
            WHEN pc >= 70 AND pc < 80 THEN 3 WHEN pc >= 60 AND pc < 70 THEN 2
            WHEN pc >= 0 AND pc < 60 THEN 1 END AS band_order,
       CASE WHEN pc >= 90 AND pc <= 100 THEN '#00ca3f' WHEN pc >= 80 AND pc < 90 THEN '#91fd57'
            WHEN pc >= 70 AND pc < 80 THEN '#fefe56' WHEN pc >= 60 AND pc < 70 THEN '#ffbf42'
            WHEN pc >= 0 AND pc < 60 THEN '#ff001a' ELSE '#808080' END AS fill_color
FROM (SELECT *, points / nullif(points_possible, 0) * 100 AS pc FROM student_standard)
