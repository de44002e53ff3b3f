WITH RECURSIVE actions AS (
    SELECT DISTINCT user_id, item_id, time_stamp, action_type
    FROM user_log
    WHERE action_type IN (1, 2, 3) AND user_id IS NOT NULL AND item_id IS NOT NULL AND time_stamp IS NOT NULL
), sizes AS (
    SELECT user_id, count(*) AS n FROM actions GROUP BY user_id
), shared AS (
    SELECT x.user_id AS a, y.user_id AS b, count(*) AS n
    FROM actions x JOIN actions y USING (item_id, time_stamp, action_type)
    WHERE x.user_id <> y.user_id
    GROUP BY ALL
), links AS (
    SELECT a, b
    FROM shared s JOIN sizes x ON x.user_id = a JOIN sizes y ON y.user_id = b
    WHERE s.n >= 3 AND 10 * s.n >= 3 * (x.n + y.n - s.n)
), reached AS (
    SELECT a, b FROM links
    UNION
    SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a
), groups AS (
    SELECT a AS user_id, min(b) AS group_id, count(*) AS group_users FROM reached GROUP BY a
)
SELECT user_id, group_id, group_users, (SELECT count(*) FROM links WHERE a = user_id) AS linked_users
FROM groups
