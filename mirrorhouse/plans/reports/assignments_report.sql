SELECT * FROM (${assignments_report_all_courses})
WHERE orgunitid IN (1234567, 1234568, 1234569)
