-- uses: rated_providers
SELECT
    prf_physn_npi_1, s_median, s_flagrate, s_unique, s_unique_fractional, risk_score,
    risk_without_variety + 20 * ifnull(s_unique_fractional, 0) AS risk_score_fractional,
    rank() OVER (ORDER BY round(risk_score, 9) DESC) AS risk_rank,
    rank() OVER (ORDER BY round(risk_score_fractional, 9) DESC) AS risk_rank_fractional
FROM rated_providers
