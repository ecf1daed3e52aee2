SELECT s.orgunitid, u.code AS coursecode, u.name AS coursename, s.dropboxid, a.name AS assignname,
       s.submitterid AS userid, s.score AS userpoints, a.possiblescore AS maxpoints,
       s.feedbackisread,
       strftime(s.feedbackreaddate, '%m/%d/%Y %H:%M:%S') AS feedbackreaddate,
       strftime(s.lastsubmissiondate, '%m/%d/%Y %H:%M:%S') AS lastsubmissiondate,
       strftime(s.completiondate, '%m/%d/%Y %H:%M:%S') AS completiondate
FROM organizational_units u
JOIN assignment_summary a USING (orgunitid)
JOIN assignment_submissions s USING (orgunitid, dropboxid)
