"""Revenue distribution across the product assortment and the two sales channels."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, when

from salesmill.functions.dates import month_start
from salesmill.functions.money import coalesce_zero, order_revenue_aggs, ratio, total
from salesmill.functions.text import code, is_known


def assign_abc_classes(
    orders: DataFrame, products: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Assign ABC classes per category by the cumulative revenue share of higher-ranked products.

    Covers the products in the product ranking that have positive revenue.
    """
    product_revenue = (
        orders.groupBy("product_id")
        .agg(total("net_amount").alias("revenue"))
        .join(products.filter(is_known("product_name")), "product_id")
        .groupBy("category", "product_name")
        .agg(total("revenue").alias("total_revenue"))
        .filter(col("total_revenue") > 0)
    )
    category_window = Window.partitionBy("category")
    category_revenue = F.sum("total_revenue").over(category_window)
    cumulative_revenue = F.sum("total_revenue").over(
        category_window.orderBy(desc("total_revenue"), "product_name")
    )
    scaled_preceding_revenue = (cumulative_revenue - col("total_revenue")) * 100
    abc_class = (
        when(scaled_preceding_revenue < category_revenue * a_percent, "A")
        .when(scaled_preceding_revenue < category_revenue * b_percent, "B")
        .otherwise("C")
    )
    return product_revenue.withColumns(
        {
            "cumulative_share": ratio(cumulative_revenue, category_revenue),
            "abc_class": abc_class,
        }
    )


def compare_channel_revenue(
    orders: DataFrame, products: DataFrame, sales: DataFrame
) -> DataFrame:
    """Compare shop and retail revenue by upper-cased product name and month."""
    product_names = products.select(
        "product_id", code("product_name").alias("product_name")
    )
    shop_revenue = (
        orders.groupBy("product_id", month_start("order_date").alias("month_start"))
        .agg(*order_revenue_aggs())
        .join(product_names, "product_id")
        .drop("product_id")
    )
    retail_revenue = sales.groupBy(
        "product_name", month_start("sale_date").alias("month_start")
    ).agg(*order_revenue_aggs())

    def sum_for_channel(column: str, channel: str) -> Column:
        return F.sum(when(col("channel") == channel, col(column)).otherwise(0))

    return (
        shop_revenue.withColumn("channel", lit("shop"))
        .unionByName(retail_revenue.withColumn("channel", lit("retail")))
        .groupBy("product_name", "month_start")
        .agg(
            sum_for_channel("total_orders", "shop").alias("shop_order_count"),
            sum_for_channel("total_orders", "retail").alias("retail_sale_count"),
            coalesce_zero(sum_for_channel("total_revenue", "shop")).alias(
                "shop_revenue"
            ),
            coalesce_zero(sum_for_channel("total_revenue", "retail")).alias(
                "retail_revenue"
            ),
        )
        .withColumn(
            "shop_share",
            ratio("shop_revenue", col("shop_revenue") + col("retail_revenue")),
        )
    )
