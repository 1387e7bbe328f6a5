"""Transactional shop tables to a small star: users, products, order lines.

Dimensions are upserted by key (a changed user or product replaces its row);
order lines are appended when the fact does not hold them yet, so a rerun adds
nothing and a line that arrives after its order is still loaded.  Line items
have no unique key of their own, so whole lines and their copies are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremart.operators import quality as Q
from hiremart.operators.merge import upsert_replace
from hiremart.operators.storage import TableStore
from hiremart.session import new_run_dir
from hiremart.sources.tables import read_table


def users_dim(customer: DataFrame) -> DataFrame:
    return customer.select(
        F.col("c_custkey").alias("user_id"),
        F.col("c_name").alias("name"),
        F.col("c_nationkey").alias("nation_key"),
        F.col("c_mktsegment").alias("segment"),
    )


def products_dim(part: DataFrame) -> DataFrame:
    return part.select(
        F.col("p_partkey").alias("product_id"),
        F.col("p_name").alias("name"),
        F.col("p_type").alias("category"),
        F.col("p_brand").alias("brand"),
        F.col("p_retailprice").alias("price"),
    )


def sold_lines(lineitem: DataFrame) -> DataFrame:
    """Order, product, quantity and discounted total of each line item."""
    return lineitem.select(
        F.col("l_orderkey").alias("order_id"), F.col("l_linenumber").alias("line_number"),
        F.col("l_partkey").alias("product_id"), F.col("l_quantity").alias("quantity"),
        (F.col("l_extendedprice") * (F.lit(1.0) - F.col("l_discount"))).alias("total"),
    )


def order_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """One fact row per sold line with the user and date of its order."""
    o = orders.select(
        F.col("o_orderkey").alias("order_id"), F.col("o_custkey").alias("user_id"),
        F.col("o_orderdate").cast("date").alias("order_date"),
    )
    return lines.join(o, "order_id").select(
        "order_id", "line_number", "user_id", "product_id", "quantity", "order_date", "total"
    )


def load_shop(store: TableStore, customer: DataFrame, part: DataFrame, orders: DataFrame, lineitem: DataFrame) -> dict[str, DataFrame]:
    out = {}
    for name, fresh, key in (("dim_users", users_dim(customer), "user_id"), ("dim_products", products_dim(part), "product_id")):
        current = store.read("shop", name) if store.exists("shop", name) else None
        out[name] = store.replace("shop", name, fresh if current is None else upsert_replace(current, fresh, [key]))
    lines = sold_lines(lineitem)
    if store.exists("shop", "fact_orders"):
        lines = lines.exceptAll(store.read("shop", "fact_orders").select(*lines.columns))
    out["fact_orders"] = store.append("shop", "fact_orders", order_lines(orders, lines))
    return out


def shop_orders_star(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Load users, products and order lines into a star; report rows per table."""
    store = TableStore(spark, out or new_run_dir(spark, "shop_orders_star"))
    written = load_shop(
        store,
        read_table(spark, base, "customer", None),
        read_table(spark, base, "part", None),
        read_table(spark, base, "orders"),
        read_table(spark, base, "lineitem", None),
    )
    return Q.row_count_report(written)


SHOP_ORDERS_STAR_SQL = """
SELECT 'dim_users' AS table_name, COUNT(*) AS row_count FROM customer
UNION ALL SELECT 'dim_products', COUNT(*) FROM part
UNION ALL SELECT 'fact_orders', COUNT(*) FROM lineitem l JOIN orders o ON o.o_orderkey = l.l_orderkey
"""
