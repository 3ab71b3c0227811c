-- uses: score_cutoffs
SELECT p_cut FROM score_cutoffs WHERE permille = 990
