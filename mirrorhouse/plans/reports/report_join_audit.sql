WITH facts AS (
    SELECT 'assignments' AS report, orgunitid,
           (SELECT count(*) FROM assignment_summary a
            WHERE a.orgunitid = s.orgunitid AND a.dropboxid = s.dropboxid) AS objects
    FROM assignment_submissions s
    UNION ALL
    SELECT 'posts', orgunitid,
           (SELECT count(*) FROM discussion_topics t
            WHERE t.orgunitid = p.orgunitid AND t.topicid = p.topicid)
    FROM discussion_posts p
), matched AS (
    SELECT *, (SELECT count(*) FROM organizational_units u WHERE u.orgunitid = f.orgunitid) AS units
    FROM facts f
)
SELECT report, orgunitid, count(*) AS fact_rows,
       count(*) FILTER (objects = 0) AS no_object_rows,
       count(*) FILTER (units = 0) AS no_unit_rows,
       count(*) FILTER (objects * units > 1) AS multiplied_rows,
       sum(objects * units)::BIGINT AS report_rows
FROM matched
GROUP BY report, orgunitid
