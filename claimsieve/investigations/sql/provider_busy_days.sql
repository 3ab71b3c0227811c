-- uses: claim_features
SELECT
    prf_physn_npi_1, clm_from_dt,
    count(DISTINCT bene_id) AS patients,
    count(*) AS claims,
    ifnull(sum(line_nch_pmt_amt_1), 0)::DECIMAL(28, 2) AS total_paid,
    median(count(DISTINCT bene_id)::DOUBLE) OVER (PARTITION BY prf_physn_npi_1) AS usual_patients
FROM claim_features
WHERE bene_id IS NOT NULL AND prf_physn_npi_1 IS NOT NULL AND clm_from_dt IS NOT NULL
GROUP BY prf_physn_npi_1, clm_from_dt
QUALIFY patients >= 5 AND patients >= 3 * usual_patients
