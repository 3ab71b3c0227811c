-- uses: scored_claims
SELECT
    clm_id, resid_ratio, s_resid, s_rules, s_prisk, anomaly_score,
    ['none', 'residual', 'rules', 'provider'][list_position(terms, list_max(terms))] AS main_driver
FROM (
    SELECT *, [round(t, 12) FOR t IN [0, s_resid * 0.5, s_rules * 0.35, s_prisk * 0.15]] AS terms
    FROM scored_claims
)
