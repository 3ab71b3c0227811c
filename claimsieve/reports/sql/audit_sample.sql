-- uses: screened_claims
SELECT
    clm_id, sp_state_code, is_priority,
    (row_number() OVER (stratum ORDER BY sha256('audit:' || clm_id)))::INT AS draw_no,
    count(*) OVER stratum AS stratum_size,
    stratum_size / least(stratum_size, 25) AS sample_weight
FROM screened_claims
WINDOW stratum AS (PARTITION BY sp_state_code, is_priority)
QUALIFY draw_no <= 25
