-- uses: flagged_claims
SELECT clm_id, prf_physn_npi_1, hcpcs_cd_1, line_nch_pmt_amt_1, rule_count FROM flagged_claims
