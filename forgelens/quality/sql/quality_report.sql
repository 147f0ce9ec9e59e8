-- uses: rule_failures
-- Whether each declared rule holds.
SELECT *, failures = 0 AS passed FROM rule_failures
