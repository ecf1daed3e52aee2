SELECT p.orgunitid, u.code AS coursecode, u.name AS coursename, t.name AS topicname,
       p.thread, p.postid, strftime(p.dateposted, '%m/%d/%Y %H:%M:%S') AS dateposted,
       p.isreply, p.score, p.userid
FROM organizational_units u
JOIN discussion_topics t USING (orgunitid)
JOIN discussion_posts p USING (orgunitid, topicid)
WHERE p.orgunitid IN (1234567, 1234568, 1234569)
