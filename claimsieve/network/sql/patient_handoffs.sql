-- uses: claim_features
WITH steps AS (
    SELECT
        bene_id, line_nch_pmt_amt_1,
        lag(prf_physn_npi_1) OVER visits AS from_provider,
        prf_physn_npi_1 AS to_provider,
        clm_from_dt - lag(clm_from_dt) OVER visits AS days
    FROM claim_features
    WHERE bene_id IS NOT NULL AND prf_physn_npi_1 IS NOT NULL AND clm_from_dt IS NOT NULL
    WINDOW visits AS (PARTITION BY bene_id ORDER BY clm_from_dt, clm_id)
)
SELECT
    from_provider, to_provider,
    count(*) AS handoffs,
    count(DISTINCT bene_id) AS patients,
    ifnull(sum(line_nch_pmt_amt_1), 0)::DECIMAL(28, 2) AS total_paid,
    count(*) / sum(count(*)) OVER (PARTITION BY from_provider) AS handoff_share
FROM steps
WHERE days <= 7 AND from_provider <> to_provider
GROUP BY from_provider, to_provider
QUALIFY patients >= 3
