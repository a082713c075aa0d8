-- uses: parsed_profiles
SELECT * EXCLUDE (raw_json) FROM raw_companies ANTI JOIN parsed_profiles USING (ticker, run_date)
UNION ALL
SELECT p.* EXCLUDE (wins) FROM parsed_profiles p LEFT JOIN raw_companies USING (ticker, run_date) WHERE wins
