-- uses: load judged_load
FROM load_outcomes
