WITH learners AS (
    SELECT orgunitid, userid FROM user_enrollments WHERE rolename = 'Learner' AND userid IS NOT NULL
    EXCEPT
    SELECT orgunitid, userid FROM user_enrollments WHERE withdrawn
)
SELECT l.orgunitid, l.userid, a.dropboxid, max(a.duedate) AS duedate
FROM learners l JOIN assignment_summary a USING (orgunitid)
WHERE a.dropboxid IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM assignment_submissions s
    WHERE s.orgunitid = l.orgunitid AND s.dropboxid = a.dropboxid AND s.submitterid = l.userid
)
GROUP BY ALL
