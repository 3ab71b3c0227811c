-- uses: rule_flags
SELECT * FROM rule_flags
