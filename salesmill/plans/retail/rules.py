"""Cleaning rules for the retail sales table."""

from salesmill.functions.text import code
from salesmill.operators.cleaning import Check, CleaningRules

# Status is checked before normalisation, so "completed" is dropped; label_variants reports these.
SALES = CleaningRules(
    table="retail_sales",
    key="sale_id",
    required=("sale_date", "product_name", "region", "net_amount"),
    checks=(Check("status", "status", lambda status: status == "Completed"),),
    normalisers={"status": code, "product_name": code, "region": code},
    stamp="processed_at",
)
