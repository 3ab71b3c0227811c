-- uses: screened_claims
SELECT
    outcome,
    count(present) AS n_rows,
    count(present) - count(prf_physn_npi_1) AS n_without_provider,
    ifnull(sum(line_nch_pmt_amt_1), 0)::DECIMAL(28, 2) AS total_paid
FROM (VALUES ('no_id'), ('repeated_id'), ('priority'), ('flagged'), ('clear')) outcomes(outcome)
LEFT JOIN (
    SELECT
        true AS present, r.prf_physn_npi_1, r.line_nch_pmt_amt_1,
        CASE
            WHEN r.clm_id IS NULL THEN 'no_id'
            WHEN s.clm_id IS NULL THEN 'repeated_id'
            WHEN is_priority THEN 'priority'
            WHEN rule_count > 0 THEN 'flagged'
            ELSE 'clear'
        END AS outcome
    FROM claims_raw r LEFT JOIN screened_claims s ON s.clm_id = r.clm_id
) USING (outcome)
GROUP BY outcome
