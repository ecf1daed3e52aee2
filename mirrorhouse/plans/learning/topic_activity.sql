WITH topics AS (
    SELECT DISTINCT orgunitid, topicid FROM discussion_topics
    WHERE orgunitid IS NOT NULL AND topicid IS NOT NULL
), posts AS (
    SELECT *, EXISTS (SELECT 1 FROM discussion_posts r WHERE r.parentpostid = p.postid) AS answered
    FROM discussion_posts p
    WHERE postid IS NOT NULL
)
SELECT orgunitid, topicid, count(DISTINCT postid) AS post_count,
       count(DISTINCT postid) FILTER (isreply) AS reply_count,
       count(DISTINCT userid) AS author_count,
       count(DISTINCT postid) FILTER (NOT isreply AND NOT answered) AS unanswered_count,
       min(dateposted) AS first_posted, max(dateposted) AS last_posted
FROM topics LEFT JOIN posts USING (orgunitid, topicid)
GROUP BY orgunitid, topicid
