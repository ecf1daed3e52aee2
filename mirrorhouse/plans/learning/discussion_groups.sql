WITH RECURSIVE posts AS (
    SELECT * FROM discussion_posts
    WHERE postid IS NOT NULL AND orgunitid IS NOT NULL AND userid IS NOT NULL
), replies AS (
    SELECT r.orgunitid, r.userid AS a, p.userid AS b
    FROM posts r JOIN posts p ON p.orgunitid = r.orgunitid AND p.postid = r.parentpostid
), links AS (
    SELECT orgunitid, a, b FROM replies UNION SELECT orgunitid, b, a FROM replies
), reach(orgunitid, userid, other) AS (
    SELECT orgunitid, userid, userid FROM posts
    UNION
    SELECT r.orgunitid, userid, b
    FROM reach r JOIN links l ON l.orgunitid = r.orgunitid AND l.a = r.other
)
SELECT orgunitid, userid, min(other) AS group_id, count(*) AS group_size
FROM reach
GROUP BY orgunitid, userid
