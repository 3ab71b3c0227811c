-- uses: claim_features
SELECT
    bene_id, prf_physn_npi_1, hcpcs_cd_1, clm_from_dt,
    count(*) AS claims,
    min(clm_id) AS first_clm_id,
    ifnull(sum(line_nch_pmt_amt_1), 0)::DECIMAL(28, 2) AS total_paid,
    ifnull(list_sum(list(line_nch_pmt_amt_1 ORDER BY clm_id)[2:]), 0)::DECIMAL(28, 2) AS repeat_paid
FROM claim_features
WHERE COLUMNS(['bene_id', 'prf_physn_npi_1', 'hcpcs_cd_1', 'clm_from_dt']) IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
