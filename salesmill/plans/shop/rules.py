"""Cleaning rules for the shop's orders, customers and products exports."""

from pyspark.sql.functions import trim, upper

from salesmill.functions.dates import iso_date
from salesmill.functions.text import UNKNOWN, code, title
from salesmill.operators.cleaning import Check, CleaningRules

# The status is not trimmed, so a padded " Cancelled " passes the check. Use find_label_variants to
# detect such values.
ORDERS = CleaningRules(
    table="shop_orders",
    key="order_id",
    required=("customer_id", "product_id", "order_date", "net_amount"),
    checks=(Check("status", "status", lambda status: upper(status) != "CANCELLED"),),
    normalisers={"status": upper},
    stamp="orders_processed_at",
)

CUSTOMERS = CleaningRules(
    table="shop_customers",
    key="customer_id",
    required=("first_name", "last_name"),
    checks=(
        Check("status", "is_active", lambda flag: code(flag) != "NO"),
        Check("age", "age", lambda age: age.between(18, 80)),
    ),
    defaults={"city": UNKNOWN, "customer_segment": UNKNOWN},
    normalisers={
        "first_name": title,
        "last_name": title,
        "city": title,
        "state": title,
        "customer_segment": title,
        "gender": title,
        "email": trim,
        "registration_date": iso_date,
        "is_active": code,
    },
    stamp="customers_processed_at",
)

PRODUCTS = CleaningRules(
    table="shop_products",
    key="product_id",
    required=("product_name", "category"),
    checks=(Check("status", "status", lambda status: code(status) != "INACTIVE"),),
    normalisers={"category": title, "brand": title, "status": code},
    renames={"status": "product_status"},
    stamp="products_processed_at",
)
