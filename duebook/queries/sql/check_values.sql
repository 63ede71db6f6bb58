-- uses: load
SELECT * FROM bad_values
