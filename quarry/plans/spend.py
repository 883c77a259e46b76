"""Jobs over customer purchase lines (exact decimal amounts)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators import splits
from quarry.plans._common import table
from quarry.session import table_path
from quarry.sources import files, fresh_path

TOTAL_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("total", T.DecimalType(28, 2)),
])


def total_spent_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact decimal sum of amounts per customer; refunds subtract, repeats count,
    null when every amount of the customer is null."""
    orders = table(spark, tables_dir, "customer_orders")
    return orders.groupBy("customer_id").agg(F.sum("amount").cast("decimal(28,2)").alias("total"))


def customers_by_spend(spark: SparkSession, tables_dir: str, ascending: bool = True) -> DataFrame:
    """Customers ordered by total spend (null totals last), then by id."""
    total = F.asc_nulls_last("total") if ascending else F.desc_nulls_last("total")
    return total_spent_by_customer(spark, tables_dir).orderBy(total, F.asc("customer_id"))


def spender_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lowest spender (ties: smaller id) and the highest (ties: larger id).

    One aggregate over the totals: ``min`` and ``max`` of ``(total, id)`` structs order
    by total, then id, which gives exactly those tie rules.
    """
    totals = total_spent_by_customer(spark, tables_dir).filter(F.col("total").isNotNull())
    ext = totals.agg(F.min(F.struct("total", "customer_id")).alias("lo"),
                     F.max(F.struct("total", "customer_id")).alias("hi"))
    rows = F.array(
        F.struct(F.lit("lowest").alias("kind"), F.col("lo.customer_id").alias("customer_id"),
                 F.col("lo.total").alias("total")),
        F.struct(F.lit("highest").alias("kind"), F.col("hi.customer_id").alias("customer_id"),
                 F.col("hi.total").alias("total")))
    return ext.filter(F.col("lo").isNotNull()).select(F.inline(rows))


def purchase_audit_sample(spark: SparkSession, tables_dir: str, size: int = 100, seed: int = 7) -> DataFrame:
    """``size`` purchase lines drawn one after another, each with a chance in proportion to its amount.

    Lines without a positive amount are never drawn, and no line twice; ``draw`` numbers them in the
    order drawn.  The same seed and rows give the same sample, however they are stored.
    """
    lines = table(spark, tables_dir, "customer_orders").filter("amount > 0")
    drawn = splits.weighted_sample(lines, ["customer_id", "product_id", "amount"], "amount", size, seed)
    return drawn.select("draw", "customer_id", "product_id", "amount")


def export_spend_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write total spend per customer as JSON lines into a new folder and return it read
    back with the explicit schema (decimals round-trip exactly)."""
    path = fresh_path(table_path(spark, tables_dir, "total_spent_json"))
    files.write_json(total_spent_by_customer(spark, tables_dir), path)
    return files.read_json(spark, path, TOTAL_SCHEMA)


# The same results in SQL (DuckDB dialect) over the raw tables as views; tests compare the jobs with them.
TOTAL_SPENT_BY_CUSTOMER_SQL = """
SELECT customer_id, CAST(sum(amount) AS DECIMAL(28,2)) AS total FROM customer_orders GROUP BY 1"""

CUSTOMERS_BY_SPEND_SQL = TOTAL_SPENT_BY_CUSTOMER_SQL + " ORDER BY total ASC NULLS LAST, customer_id"

SPENDER_EXTREMES_SQL = f"""
WITH t AS ({TOTAL_SPENT_BY_CUSTOMER_SQL}), v AS (SELECT * FROM t WHERE total IS NOT NULL)
(SELECT 'lowest' AS kind, customer_id, total FROM v ORDER BY total, customer_id LIMIT 1)
UNION ALL
(SELECT 'highest', customer_id, total FROM v ORDER BY total DESC, customer_id DESC LIMIT 1)"""

EXPORT_SPEND_JSON_SQL = TOTAL_SPENT_BY_CUSTOMER_SQL
