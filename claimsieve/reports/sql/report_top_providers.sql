-- uses: provider_risk
SELECT *, (row_number() OVER (ORDER BY round(risk_score, 9) DESC, prf_physn_npi_1))::INT AS risk_rank
FROM provider_risk
QUALIFY risk_rank <= 20
