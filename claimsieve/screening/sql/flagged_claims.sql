-- uses: scoped_flags
SELECT * EXCLUDE (scope) FROM scoped_flags WHERE scope = 0
