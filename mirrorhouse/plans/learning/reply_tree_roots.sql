WITH RECURSIVE posts AS (
    SELECT postid, min(parentpostid) AS parent FROM discussion_posts
    WHERE postid IS NOT NULL
    GROUP BY postid
), reached(postid, status, root_postid, depth) AS (
    SELECT postid, if(parent IS NULL, 'rooted', 'orphaned'), postid, 0::BIGINT
    FROM posts
    WHERE parent IS NULL OR parent NOT IN (SELECT postid FROM posts)
    UNION ALL
    SELECT p.postid, status, root_postid, depth + 1
    FROM reached r JOIN posts p ON p.parent = r.postid
)
SELECT postid, coalesce(status, 'cycle') AS status, root_postid, depth
FROM posts LEFT JOIN reached USING (postid)
