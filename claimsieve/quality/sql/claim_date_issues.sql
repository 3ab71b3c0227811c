-- uses: single_claims, claim_features
SELECT * FROM (
    SELECT
        clm_id,
        unnest([
            if(r.bene_birth_dt <> '0' AND birth_date IS NULL, 'unreadable_birth', NULL),
            if(r.bene_death_dt <> '0' AND death_date IS NULL, 'unreadable_death', NULL),
            if(r.clm_from_dt <> '0' AND c.clm_from_dt IS NULL, 'unreadable_from', NULL),
            if(r.clm_thru_dt <> '0' AND c.clm_thru_dt IS NULL, 'unreadable_thru', NULL),
            if(c.clm_thru_dt < c.clm_from_dt, 'reversed', NULL),
            if(c.clm_from_dt < birth_date, 'before_birth', NULL),
            if(c.clm_from_dt > death_date, 'after_death', NULL)
        ]) AS issue,
        c.prf_physn_npi_1,
        c.line_nch_pmt_amt_1
    FROM claim_features c JOIN single_claims r USING (clm_id)
)
WHERE issue IS NOT NULL
