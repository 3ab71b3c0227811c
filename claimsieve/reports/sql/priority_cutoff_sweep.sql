-- uses: scored_claims, score_cutoffs
SELECT
    permille, p_cut,
    count(*) AS claims,
    count(DISTINCT prf_physn_npi_1) AS providers,
    ifnull(sum(line_nch_pmt_amt_1), 0)::DECIMAL(28, 2) AS total_paid
FROM score_cutoffs JOIN scored_claims ON anomaly_score >= p_cut
GROUP BY ALL
