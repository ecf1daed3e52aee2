WITH RECURSIVE subtree(top, unit) AS (
    SELECT orgunitid, orgunitid FROM organizational_units WHERE orgunitid IS NOT NULL
    UNION
    SELECT top, orgunitid
    FROM subtree JOIN organizational_units ON parentorgunitid = unit
    WHERE orgunitid IS NOT NULL
)
SELECT top AS orgunitid, count(*) AS unit_count,
       sum((SELECT count(*) FROM assignment_submissions s WHERE s.orgunitid = unit))::BIGINT
           AS submission_count,
       sum((SELECT count(*) FROM discussion_posts p WHERE p.orgunitid = unit))::BIGINT AS post_count
FROM subtree
GROUP BY top
