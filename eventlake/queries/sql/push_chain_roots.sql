WITH RECURSIVE firsts AS (
    SELECT * FROM push
    QUALIFY row_number() OVER (PARTITION BY repo_id, head ORDER BY created_at, id, before) = 1
),
links AS MATERIALIZED (
    SELECT child.repo_id, child.head, parent.head AS parent
    FROM firsts child
    LEFT JOIN firsts parent ON parent.repo_id = child.repo_id AND parent.head = child.before
        AND (parent.created_at, parent.id) < (child.created_at, child.id)
),
descent AS (
    SELECT repo_id, head, head AS root, 0::BIGINT AS depth FROM links WHERE parent IS NULL
    UNION ALL
    SELECT l.repo_id, l.head, root, depth + 1
    FROM descent d JOIN links l ON l.repo_id = d.repo_id AND l.parent = d.head
)
SELECT repo_id, lower(hex(head)) AS head, lower(hex(root)) AS root, depth FROM descent
