WITH activities AS (
    SELECT orgunitid, submitterid AS userid, lastsubmissiondate AS moment, false AS is_post
    FROM (SELECT DISTINCT * FROM assignment_submissions)
    UNION ALL
    SELECT orgunitid, userid, dateposted, true FROM (SELECT DISTINCT * FROM discussion_posts)
), weeks AS (
    SELECT orgunitid, date_trunc('week', moment)::DATE AS week_start,
           count(*) FILTER (NOT is_post) AS submission_count,
           count(*) FILTER (is_post) AS post_count, count(DISTINCT userid) AS active_users
    FROM activities
    WHERE orgunitid IS NOT NULL AND moment IS NOT NULL
    GROUP BY ALL
)
SELECT w.*, w.active_users - coalesce(b.active_users, 0) AS user_change
FROM weeks w LEFT JOIN weeks b ON b.orgunitid = w.orgunitid AND b.week_start = w.week_start - 7
