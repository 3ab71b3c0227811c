-- uses: claims_scored
SELECT * FROM claims_scored
