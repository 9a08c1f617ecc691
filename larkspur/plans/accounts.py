"""Customer accounts of the shop: who belongs together, and what to offer whom."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.functions.ip import ip_number
from larkspur.functions.text import field
from larkspur.operators.components import connected_components
from larkspur.operators.ranking import top_n_per_group, with_position
from larkspur.operators.records import parse_orders
from larkspur.session import cut_lineage, load_table

#: Customers who bought more different products than this get a longer list of candidates.
FEW_PRODUCTS = 50


def customer_orders(order_events: DataFrame) -> DataFrame:
    """Kept orders with their ``customer``, field 2 of the record."""
    return parse_orders(order_events.withColumn("customer", field(F.col("msg_value"), " ", 2)), ["customer"])


def link_accounts(orders: DataFrame) -> DataFrame:
    """(customer, group_id, customers, addresses): groups of customers who share addresses, over any number of steps.

    Each address ties its customers to the least of them, so that an address
    with many customers gives one link for each and no pairs.  Invalid
    addresses link nobody.
    """
    used = cut_lineage(orders.select("customer", ip_number(F.col("ip")).alias("ip_num")).distinct())
    hubs = used.where("ip_num IS NOT NULL").groupBy("ip_num").agg(F.min("customer").alias("hub"))
    found = connected_components(used.join(hubs, "ip_num").select(F.col("customer").alias("a"), F.col("hub").alias("b")))
    grouped = used.select("customer").distinct().join(found.withColumnRenamed("node", "customer"), "customer", "left").select(
        "customer", F.coalesce("component", "customer").alias("group_id")
    )
    grouped = cut_lineage(grouped)
    # all customers of an address are in one group, so its hub alone places it
    addresses = hubs.groupBy(F.col("hub").alias("customer")).agg(F.count(F.lit(1)).alias("n"))
    sizes = grouped.join(addresses, "customer", "left").groupBy("group_id").agg(
        F.count(F.lit(1)).alias("customers"), F.coalesce(F.sum("n"), F.lit(0)).alias("addresses")
    )
    return grouped.join(sizes, "group_id").select("customer", "group_id", "customers", "addresses")


def linked_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every customer with the group of accounts that ordered from the same client addresses."""
    return link_accounts(customer_orders(load_table(spark, base_dir, "order_events")))


def recommend(purchases: DataFrame, k: int, rank: int = 16, seed: int = 7) -> DataFrame:
    """(customer, position, sku, score): the ``k`` best products that each customer hasn't bought yet.

    ``purchases`` has one row per customer and sku with the number of orders.
    Alternating least squares learns factors from who bought what, how often.
    A customer's own products are taken out of a list that is longer by as
    many.  The few customers with over ``FEW_PRODUCTS`` products have lists
    of their own length, so they don't lengthen everybody's.
    """
    customers = with_position(purchases.groupBy("customer").agg(F.count(F.lit(1)).alias("bought")), [F.col("customer")], "user")
    products = with_position(purchases.select("sku").distinct(), [F.col("sku")], "item")
    customers, products = customers.withColumn("user", F.col("user").cast("int")), products.withColumn("item", F.col("item").cast("int"))
    known = cut_lineage(purchases.join(customers, "customer").join(products, "sku").select("user", "item", F.col("orders").cast("float").alias("orders"), "bought"))
    most = known.agg(F.max("bought")).first()[0]
    if most is None:
        return purchases.select("customer", F.lit(0).alias("position"), "sku", F.lit(0.0).alias("score"))
    als = ALS(rank=rank, maxIter=10, regParam=0.05, implicitPrefs=True, alpha=20.0, userCol="user", itemCol="item", ratingCol="orders", seed=seed)
    model = als.setCheckpointInterval(5).fit(known)
    lists = model.recommendForUserSubset(known.where(F.col("bought") <= FEW_PRODUCTS), k + min(most, FEW_PRODUCTS))
    if most > FEW_PRODUCTS:
        lists = lists.unionByName(model.recommendForUserSubset(known.where(F.col("bought") > FEW_PRODUCTS), k + most))
    offers = lists.select("user", F.explode("recommendations").alias("r")).select("user", "r.item", F.col("r.rating").cast("double").alias("score"))
    new = offers.join(known, ["user", "item"], "left_anti")
    best = top_n_per_group(new, ["user"], [F.col("score").desc(), F.col("item")], k, "position")
    return best.join(customers, "user").join(products, "item").select("customer", "position", "sku", "score")


def recommend_products(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Products to offer to each customer, learnt from the orders of all."""
    orders = customer_orders(load_table(spark, base_dir, "order_events"))
    return recommend(orders.groupBy("customer", "sku").agg(F.count(F.lit(1)).alias("orders")), k)
