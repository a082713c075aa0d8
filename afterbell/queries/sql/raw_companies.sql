-- uses: bronze_ingest_companies
-- The table after the merge. For the statements that follow, it hides the input table of the same name.
SELECT *, '' AS raw_json FROM bronze_ingest_companies
