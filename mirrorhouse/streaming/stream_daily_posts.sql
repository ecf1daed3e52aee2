SELECT orgunitid, dateposted::DATE AS post_date, count(DISTINCT postid) AS post_count,
       count(DISTINCT postid) FILTER (isreply) AS reply_count,
       count(DISTINCT userid) AS author_count
FROM discussion_posts
WHERE postid IS NOT NULL AND orgunitid IS NOT NULL AND dateposted IS NOT NULL
GROUP BY ALL
