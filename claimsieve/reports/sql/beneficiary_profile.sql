-- uses: screened_claims
WITH visits AS (
    SELECT DISTINCT bene_id, prf_physn_npi_1, clm_from_dt AS day FROM screened_claims
), periods AS (
    SELECT s.bene_id, s.day, count(DISTINCT v.prf_physn_npi_1) AS n
    FROM visits s JOIN visits v ON v.bene_id = s.bene_id AND v.day BETWEEN s.day AND s.day + 29
    GROUP BY ALL
)
SELECT
    bene_id,
    count(*) AS claims,
    count(*) FILTER (rule_count > 0) AS flagged,
    count(*) FILTER (is_priority) AS priority,
    ifnull(sum(line_nch_pmt_amt_1), 0)::DECIMAL(28, 2) AS total_paid,
    max(anomaly_score) AS max_score,
    count(DISTINCT prf_physn_npi_1) AS providers,
    ifnull(max(peak), 0) AS peak_providers_30d
FROM screened_claims
LEFT JOIN (SELECT bene_id, max(n) AS peak FROM periods GROUP BY ALL) USING (bene_id)
WHERE bene_id IS NOT NULL
GROUP BY bene_id
