"""Retail store pipeline: cleaning rules for the flat sales table, reports and the refresh job."""
