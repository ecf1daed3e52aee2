SELECT postid, orgunitid, topicid, thread, parentpostid, userid, dateposted, isreply, score, body
FROM discussion_posts
