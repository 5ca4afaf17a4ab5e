"""Online shop pipeline: cleaning rules, the master table, reports and the refresh job."""
