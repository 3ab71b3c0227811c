-- uses: claim_features
WITH days AS (
    SELECT prf_physn_npi_1, clm_from_dt, count(*) AS n, sum(line_nch_pmt_amt_1) AS paid
    FROM claim_features
    WHERE prf_physn_npi_1 IS NOT NULL AND clm_from_dt IS NOT NULL
    GROUP BY ALL
), months AS (
    SELECT
        prf_physn_npi_1,
        date_trunc('month', clm_from_dt)::DATE AS claim_month,
        sum(n)::BIGINT AS claims,
        ifnull(sum(paid), 0)::DECIMAL(28, 2) AS total_paid,
        max(n) AS busiest_day_claims
    FROM days
    GROUP BY ALL
)
SELECT
    m.*,
    ifnull(sum(p.claims), 0)::BIGINT AS prior_claims,
    any_value(m.claims) / (sum(p.claims) / 6) AS volume_ratio
FROM months m
LEFT JOIN months p ON p.prf_physn_npi_1 = m.prf_physn_npi_1
    AND date_diff('month', p.claim_month, m.claim_month) BETWEEN 1 AND 6
GROUP BY ALL
