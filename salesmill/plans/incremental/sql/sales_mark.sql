SELECT max(last_loaded_at) AS mark FROM load_marks WHERE table_name = 'SalesData'
