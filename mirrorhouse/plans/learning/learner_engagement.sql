WITH learners AS (
    SELECT DISTINCT orgunitid, userid FROM user_enrollments
    WHERE rolename = 'Learner' AND orgunitid IS NOT NULL AND userid IS NOT NULL
), activities AS (
    SELECT orgunitid, submitterid AS userid, dropboxid, NULL AS postid, lastsubmissiondate AS moment
    FROM assignment_submissions
    UNION ALL
    SELECT orgunitid, userid, NULL, postid, dateposted FROM discussion_posts
), gaps AS (
    SELECT *, moment::DATE
              - lag(moment::DATE) OVER (PARTITION BY orgunitid, userid ORDER BY moment) AS gap
    FROM activities
)
SELECT orgunitid, userid, count(DISTINCT dropboxid) AS assignment_count,
       count(DISTINCT postid) AS post_count, count(DISTINCT moment::DATE) AS active_days,
       max(moment) AS last_active, max(gap) FILTER (gap > 0) AS longest_gap_days
FROM learners LEFT JOIN gaps USING (orgunitid, userid)
GROUP BY orgunitid, userid
