-- uses: single_claims
SELECT
    desynpuf_id AS bene_id, column_name,
    count(*) AS n_values,
    first(stated ORDER BY n DESC, stated) AS usual_value,
    max(n) AS n_usual,
    (sum(n) - max(n))::BIGINT AS n_other
FROM (
    SELECT desynpuf_id, column_name, stated, count(*) AS n
    FROM (
        UNPIVOT single_claims ON bene_birth_dt, bene_death_dt, bene_sex_ident_cd, bene_race_cd
        INTO NAME column_name VALUE stated
    )
    WHERE desynpuf_id IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
HAVING count(*) > 1
