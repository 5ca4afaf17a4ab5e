SELECT DISTINCT * FROM source_changes
