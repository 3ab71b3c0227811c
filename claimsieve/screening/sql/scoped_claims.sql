-- uses: claim_features
-- Each claim once for the whole table (scope 0) and, if dated, once for its service year.
SELECT *, 0 AS scope FROM claim_features
UNION ALL
SELECT *, year(clm_from_dt) FROM claim_features WHERE clm_from_dt IS NOT NULL
