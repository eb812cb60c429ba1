WITH linked AS (
    SELECT *, lead(asset_sk) OVER w AS next_sk, lead(valid_from) OVER w AS next_from,
           lead([symbol, name, explorer]) OVER w AS next_values
    FROM asset_history
    WHERE asset_id <> ''
    WINDOW w AS (PARTITION BY asset_id ORDER BY valid_from, asset_sk)
)
SELECT asset_sk, issue, asset_id, next_sk
FROM linked, LATERAL (VALUES
    ('backward', valid_to < valid_from),
    ('left_open', valid_to IS NULL AND next_sk IS NOT NULL),
    ('overlap', valid_to > next_from),
    ('gap', valid_to < next_from),
    ('no_successor', valid_to IS NOT NULL AND next_sk IS NULL),
    ('no_change', [symbol, name, explorer] IS NOT DISTINCT FROM next_values)
) tests (issue, applies)
WHERE applies
UNION ALL
SELECT asset_sk, 'no_id', asset_id, NULL FROM asset_history WHERE coalesce(asset_id, '') = ''
