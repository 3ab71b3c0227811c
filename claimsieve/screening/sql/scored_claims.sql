-- uses: claim_residuals, residual_range, rated_providers
SELECT
    *,
    ifnull((resid_ratio - bounds.low) / bounds.width, 0) AS s_resid,
    rule_count / 5 AS s_rules,
    ifnull(risk_score / 100, 0) AS s_prisk,
    round(s_resid * 0.5 + s_rules * 0.35 + s_prisk * 0.15, 12) AS anomaly_score
FROM (SELECT *, (SELECT r FROM residual_range r) AS bounds FROM claim_residuals)
LEFT JOIN rated_providers USING (prf_physn_npi_1)
