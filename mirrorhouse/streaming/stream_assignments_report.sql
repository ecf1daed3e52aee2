SELECT * FROM (${assignments_report_all_courses})
