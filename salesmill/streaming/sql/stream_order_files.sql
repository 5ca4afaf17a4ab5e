-- uses: order_files_ingest
SELECT * FROM order_files_ingest
