-- uses: scoped_providers
SELECT * EXCLUDE (scope) FROM scoped_providers WHERE scope = 0
