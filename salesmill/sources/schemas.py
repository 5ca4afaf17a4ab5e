"""Declared input table schemas. Column order matters: it breaks ties during deduplication."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_ID = LongType()
_INT = IntegerType()
_TEXT = StringType()
_DATE = DateType()
_MONEY = DecimalType(18, 2)
_TIMESTAMP = TimestampNTZType()


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


SHOP_ORDERS = _build_schema(
    order_id=_ID,
    customer_id=_ID,
    product_id=_ID,
    order_date=_DATE,
    net_amount=_MONEY,
    status=_TEXT,
    shipping_state=_TEXT,
    quantity=_INT,
    discount_pct=_INT,
    payment_method=_TEXT,
    order_note=_TEXT,
)
SHOP_CUSTOMERS = _build_schema(
    customer_id=_ID,
    first_name=_TEXT,
    last_name=_TEXT,
    city=_TEXT,
    state=_TEXT,
    customer_segment=_TEXT,
    gender=_TEXT,
    email=_TEXT,
    registration_date=_TEXT,
    is_active=_TEXT,
    age=_INT,
    phone=_TEXT,
)
SHOP_PRODUCTS = _build_schema(
    product_id=_ID,
    product_name=_TEXT,
    category=_TEXT,
    brand=_TEXT,
    status=_TEXT,
    list_price=_MONEY,
)
ORDER_FILES = _build_schema(
    file_id=_ID, file_name=_TEXT, arrived_at=_TIMESTAMP, csv_text=_TEXT
)
RETAIL_SALES = _build_schema(
    sale_id=_ID,
    sale_date=_DATE,
    sale_year=_INT,
    sale_month=_INT,
    product_name=_TEXT,
    category=_TEXT,
    region=_TEXT,
    sales_rep=_TEXT,
    customer_segment=_TEXT,
    net_amount=_MONEY,
    discount_pct=_INT,
    status=_TEXT,
    quantity=_INT,
)
SOURCE_SALES = _build_schema(
    sale_id=_ID,
    sale_date=_DATE,
    region=_TEXT,
    product_name=_TEXT,
    net_amount=_MONEY,
    status=_TEXT,
    updated_at=_TIMESTAMP,
)
SOURCE_CHANGES = StructType(
    [
        *_build_schema(change_id=_ID, committed_at=_TIMESTAMP, is_delete=BooleanType()),
        *SOURCE_SALES,
    ]
)
LOAD_WATERMARKS = _build_schema(table_name=_TEXT, last_loaded_at=_TIMESTAMP)

SCHEMAS_BY_TABLE = {
    "shop_orders": SHOP_ORDERS,
    "shop_customers": SHOP_CUSTOMERS,
    "shop_products": SHOP_PRODUCTS,
    "order_files": ORDER_FILES,
    "retail_sales": RETAIL_SALES,
    "source_sales": SOURCE_SALES,
    "reporting_sales": SOURCE_SALES,
    "source_changes": SOURCE_CHANGES,
    "load_marks": LOAD_WATERMARKS,
}
