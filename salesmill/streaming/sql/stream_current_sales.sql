-- uses: merge_source_changes
SELECT * FROM merge_source_changes
