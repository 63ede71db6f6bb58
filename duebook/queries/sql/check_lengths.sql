-- uses: load
SELECT * FROM long_texts
