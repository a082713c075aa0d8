-- uses: change_summary
SELECT source_table, operation, event_count, first_version, latest_version FROM change_summary
