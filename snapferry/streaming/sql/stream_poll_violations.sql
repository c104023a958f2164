-- uses: poll_violations
SELECT * FROM poll_violations
