import pytest

from hiremart.plans import shop
from tests.conftest import assert_matches_sql, data_dir, spark_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, scale):
    base = data_dir(scale)
    assert_matches_sql(shop.shop_orders_star(spark, base), base, shop.SHOP_ORDERS_STAR_SQL)


def test_rerun_adds_nothing_and_upserts_dimensions(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    from hiremart.operators.storage import TableStore
    from hiremart.sources.tables import read_table

    store = TableStore(spark, str(tmp_path))
    c, p = read_table(spark, sf001, "customer", None), read_table(spark, sf001, "part", None)
    o, li = read_table(spark, sf001, "orders"), read_table(spark, sf001, "lineitem", None)
    first = {k: spark_rows(v) for k, v in shop.load_shop(store, c, p, o, li).items()}
    renamed = c.withColumn("c_name", F.when(F.col("c_custkey") == 1, F.lit("Renamed")).otherwise(F.col("c_name")))
    second = shop.load_shop(store, renamed, p, o, li)
    assert spark_rows(second["fact_orders"]) == first["fact_orders"]
    users = {r["user_id"]: r["name"] for r in second["dim_users"].collect()}
    assert users[1] == "Renamed" and len(users) == len(first["dim_users"])


def test_late_lines_and_copies_arrive(spark, sf0001, tmp_path):
    from hiremart.operators.storage import TableStore
    from hiremart.sources.tables import read_table

    store = TableStore(spark, str(tmp_path))
    c, p = read_table(spark, sf0001, "customer", None), read_table(spark, sf0001, "part", None)
    o, li = read_table(spark, sf0001, "orders"), read_table(spark, sf0001, "lineitem", None)
    key = o.join(li, o.o_orderkey == li.l_orderkey).select("l_orderkey").first()[0]
    line = li.filter(li.l_orderkey == key).limit(1)
    early = spark.createDataFrame(li.exceptAll(line).collect(), li.schema)
    before = shop.load_shop(store, c, p, o, early)["fact_orders"].count()
    assert shop.load_shop(store, c, p, o, li)["fact_orders"].count() == before + 1
    assert shop.load_shop(store, c, p, o, li.unionByName(line))["fact_orders"].count() == before + 2
