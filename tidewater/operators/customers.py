"""What retail customers do: scores, retention, follow-up purchases and sales.

Invoice dates are text, month first (``2/28/2030 9:05``).  They are read without
a time zone, so results do not depend on the session's.  Lines of invoices that
start with ``C`` are cancellations.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.operators.baskets import item_descriptions
from tidewater.operators.pairs import pairs_within
from tidewater.operators.ranks import share_limits, share_score
from tidewater.session import ensure_checkpoint_dir

_WRITTEN = r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})\z"


def invoice_time(written: Column) -> Column:
    """The time of an invoice; null if the text is none."""
    iso = F.regexp_replace(written, _WRITTEN, "$3-$1-$2 $4:$5:00")
    return F.when(written.rlike(_WRITTEN), iso.try_cast("timestamp_ntz"))


def dated_lines(lines: DataFrame) -> DataFrame:
    """Lines with an invoice number and a real date, plus ``time`` and ``sale``
    (false for cancellations)."""
    return (lines.withColumn("time", invoice_time(F.col("invoice_date")))
            .where(F.col("invoice_no").isNotNull() & F.col("time").isNotNull())
            .withColumn("sale", ~F.col("invoice_no").startswith("C")))


def line_value() -> Column:
    """Quantity times the price in whole hundredths, exact; a price that is no
    finite number counts as 0."""
    price = F.col("unit_price")
    finite = ~F.isnan(price) & (F.abs(price) < float("inf"))
    return F.col("quantity") * F.when(finite, price.cast("string").cast("decimal(27,2)")).otherwise(0)


def customer_segments(lines: DataFrame, parts: int = 5) -> DataFrame:
    """Score customers by how recently, how often and for how much they buy:
    ``(customer_id, last_order, orders, spend, recency, frequency, monetary)``.

    Scores go from 1 to ``parts`` by the share of customers that are strictly
    worse.  Cancellations lower the spend; customers without a sale are left out.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    customers = (dated_lines(lines).where(F.col("customer_id").isNotNull()).groupBy("customer_id")
                 .agg(F.max(F.when(F.col("sale"), F.col("time"))).cast("date").alias("last_order"),
                      F.count_distinct(F.when(F.col("sale"), F.col("invoice_no"))).alias("orders"),
                      F.sum(line_value()).cast("decimal(20,2)").alias("spend"))
                 .where("orders > 0").checkpoint())
    scores = {"recency": "last_order", "frequency": "orders", "monetary": "spend"}
    return customers.select("*", *[share_score(F.col(value), share_limits(customers, value, parts)).alias(name)
                                   for name, value in scores.items()])


def customer_retention(lines: DataFrame) -> DataFrame:
    """Of the customers won in each month, how many buy in the months after:
    ``(cohort, months_later, customers, share)``."""
    month = F.year("time") * 12 + F.month("time") - 1
    buyers = (dated_lines(lines).where(F.col("sale") & F.col("customer_id").isNotNull())
              .groupBy("customer_id").agg(F.collect_set(month).alias("months")))
    counts = (buyers.select(F.array_min("months").alias("first"), F.explode("months").alias("month"))
              .groupBy("first", "month").agg(F.count(F.lit(1)).alias("customers")))
    won = F.max(F.when(F.col("month") == F.col("first"), F.col("customers"))).over(Window.partitionBy("first"))
    return counts.select(F.make_date(F.expr("first div 12").cast("int"), F.col("first") % 12 + 1, F.lit(1)).alias("cohort"),
                         (F.col("month") - F.col("first")).alias("months_later"), "customers",
                         (F.col("customers") / won).alias("share"))


def sales_report(lines: DataFrame) -> DataFrame:
    """Orders, customers and revenue by country and month, with a null month for a
    country's total, a null country for a month's, and both for everything."""
    sold = dated_lines(lines).withColumns({
        "month": F.trunc("time", "month"), "order": F.when(F.col("sale"), F.col("invoice_no")),
        "buyer": F.when(F.col("sale"), F.col("customer_id")), "value": line_value()})
    return (sold.cube("country", "month")
            .agg(F.count_distinct("order").alias("orders"), F.count_distinct("buyer").alias("customers"),
                 F.sum("value").cast("decimal(20,2)").alias("revenue")))


def follow_up_purchases(lines: DataFrame, min_support: float = 0.02, min_confidence: float = 0.4) -> DataFrame:
    """Products that customers buy at a later time than another, or again:
    ``(first_code, first_description, next_code, next_description, customers, confidence)``.

    Only the first and last time a customer bought a product matter.  A pair
    needs ``min_support`` of all customers, so products with fewer buyers are
    left out before any pair is made.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    sales = dated_lines(lines).where(F.col("sale") & F.col("customer_id").isNotNull() & F.col("stock_code").isNotNull())
    bought = (sales.groupBy("customer_id", "stock_code")
              .agg(F.min("time").alias("first"), F.max("time").alias("last")).checkpoint())
    needed = -(-Fraction(str(min_support)) * bought.select("customer_id").distinct().count() // 1)
    buyers = bought.groupBy("stock_code").agg(F.count(F.lit(1)).alias("buyers")).where(F.col("buyers") >= int(needed))
    pairs = pairs_within(bought.join(buyers, "stock_code", "left_semi"), "customer_id", ["stock_code", "first", "last"])
    ways = F.array_distinct(F.array(F.struct(F.col("a").alias("x"), F.col("b").alias("y")),
                                    F.struct(F.col("b").alias("x"), F.col("a").alias("y"))))
    followed = (pairs.select(F.explode(ways).alias("p")).where("p.x.first < p.y.last")
                .groupBy(F.col("p.x.stock_code").alias("first_code"), F.col("p.y.stock_code").alias("next_code"))
                .agg(F.count(F.lit(1)).alias("customers")).where(F.col("customers") >= int(needed)))
    names = item_descriptions(sales)
    return (followed.join(buyers.withColumnRenamed("stock_code", "first_code"), "first_code")
            .withColumn("confidence", F.col("customers") / F.col("buyers")).where(F.col("confidence") >= min_confidence)
            .join(names.toDF("first_code", "first_description"), "first_code")
            .join(names.toDF("next_code", "next_description"), "next_code")
            .select("first_code", "first_description", "next_code", "next_description", "customers", "confidence"))
