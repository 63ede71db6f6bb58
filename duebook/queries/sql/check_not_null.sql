-- uses: load
SELECT * FROM missing_values
