WITH RECURSIVE mentions AS (
    FROM (SELECT asset_id, explorer FROM ticks UNION SELECT asset_id, explorer FROM asset_history)
    WHERE asset_id <> ''
), links AS MATERIALIZED (
    SELECT DISTINCT a.asset_id AS one, b.asset_id AS other
    FROM mentions a
    JOIN mentions b ON trim(lower(a.asset_id), ' ') = trim(lower(b.asset_id), ' ')
                       OR nullif(a.explorer, '') = b.explorer
), reached AS (
    SELECT one, other FROM links
    UNION
    SELECT r.one, l.other FROM reached r JOIN links l ON r.other = l.one
)
SELECT one AS asset_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY one
