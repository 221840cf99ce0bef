"""Market-basket analysis: baskets from invoice lines, frequent itemsets,
association rules and product labels.

Mining uses Spark's parallel FP-growth.  The mined itemsets are checkpointed
to the shared checkpoint folder, and rules are derived from them with joins,
so the (expensive) mining runs once per analysis and survives a lost executor.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.records import bracket_label
from tidewater.session import ensure_checkpoint_dir, new_work_dir


def complete_lines(lines: DataFrame) -> DataFrame:
    """Lines carrying both an invoice number and a stock code: ``(invoice_no, stock_code)``.

    Cancellations and returns stay; empty strings are not null.
    """
    return (lines.where(F.col("invoice_no").isNotNull() & F.col("stock_code").isNotNull())
            .select("invoice_no", "stock_code"))


def build_baskets(lines: DataFrame) -> DataFrame:
    """One basket per invoice: ``(invoice_no, items)`` with distinct, sorted codes.

    ``collect_set`` de-duplicates within each task before the shuffle, so a
    basket holds at most one entry per distinct product however many lines
    repeat it.
    """
    return (complete_lines(lines).groupBy("invoice_no")
            .agg(F.array_sort(F.collect_set("stock_code")).alias("items")))


def item_descriptions(lines: DataFrame, order_by: str | None = None) -> DataFrame:
    """One description per stock code: the smallest non-null description in
    binary order (or, with ``order_by``, the non-null description of the line
    with the smallest value of that column), or the code itself when every
    description is null."""
    described = lines.where(F.col("invoice_no").isNotNull() & F.col("stock_code").isNotNull())
    if order_by is None:
        chosen = F.min("description")
    else:
        chosen = F.min_by("description", F.when(F.col("description").isNotNull(), F.col(order_by)))
    return (described.groupBy("stock_code")
            .agg(F.coalesce(chosen, F.col("stock_code")).alias("description")))


@dataclass
class BasketMining:
    """Frequent itemsets ``(items, freq)`` and the basket count they came from."""

    itemsets: DataFrame
    baskets: int
    min_count: int


def mine_itemsets(spark: SparkSession, baskets: DataFrame, min_support: float = 0.02,
                  partitions: int | None = None,
                  max_basket_size: int | None = None) -> BasketMining:
    """Every item set (any size) contained in at least ``ceil(min_support * N)``
    baskets, with items sorted ascending.

    The number of itemsets can grow exponentially with basket width; with
    ``max_basket_size`` set, a wider basket is an error rather than silently
    truncated (truncation would change every support).  The result is
    checkpointed, so later rule and label steps reuse it instead of mining again.
    """
    ensure_checkpoint_dir(spark)
    items = baskets.select("items").persist()
    try:
        n, widest = items.agg(F.count(F.lit(1)), F.max(F.size("items"))).collect()[0]
        if max_basket_size is not None and (widest or 0) > max_basket_size:
            raise ValueError(f"a basket holds {widest} items, more than {max_basket_size}")
        fp = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=1.0)
        fp.setNumPartitions(partitions or max(spark.sparkContext.defaultParallelism,
                                              items.rdd.getNumPartitions()))
        model = fp.fit(items)
        itemsets = (model.freqItemsets
                    .select(F.array_sort("items").alias("items"),
                            F.col("freq").cast("bigint").alias("freq"))
                    .checkpoint(eager=True))
    finally:
        items.unpersist()
    return BasketMining(itemsets, n, int(math.ceil(min_support * n)))


def association_rules(mining: BasketMining, min_confidence: float = 0.4) -> DataFrame:
    """Rules ``X -> y`` with one consequent item: ``(antecedent, consequent,
    confidence, lift, support)``.

    Each frequent set ``S`` with two or more items yields a candidate per item
    ``y`` in it, with ``X = S - {y}`` (frequent, by monotonicity); confidence is
    ``freq(S) / freq(X)`` and the threshold is inclusive.
    """
    sets = mining.itemsets
    n = float(mining.baskets)
    candidates = (sets.where(F.size("items") >= 2)
                  .select(F.col("items").alias("whole"), F.col("freq").alias("freq_whole"),
                          F.explode("items").alias("consequent"))
                  .withColumn("antecedent", F.array_remove("whole", F.col("consequent"))))
    antecedents = sets.select(F.col("items").alias("antecedent"), F.col("freq").alias("freq_x"))
    singles = sets.where(F.size("items") == 1).select(
        F.col("items")[0].alias("consequent"), F.col("freq").alias("freq_y"))
    rules = (candidates.join(antecedents, "antecedent")
             .withColumn("confidence", F.col("freq_whole") / F.col("freq_x"))
             .where(F.col("confidence") >= min_confidence)
             .join(singles, "consequent"))
    return rules.select(
        "antecedent", "consequent", "confidence",
        (F.col("confidence") / (F.col("freq_y") / F.lit(n))).alias("lift"),
        (F.col("freq_whole") / F.lit(n)).alias("support"),
    )


def basket_offers(mining: BasketMining, baskets: DataFrame, min_confidence: float = 0.4) -> DataFrame:
    """Products that the rules suggest for each basket and it does not hold yet:
    ``(invoice_no, stock_code, confidence)``, with the best rule's confidence.

    A rule meets only the baskets that hold the rarest item of its antecedent,
    which are then checked for the other items.  The rules are stored first: Spark
    then knows how few they are and sends them to the baskets, instead of moving
    every basket once per item to meet them.
    """
    rules = association_rules(mining, min_confidence).select("antecedent", "consequent", "confidence")
    singles = mining.itemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), "freq")
    keyed = (rules.withColumn("item", F.explode("antecedent")).join(singles, "item")
             .groupBy("antecedent", "consequent", "confidence").agg(F.min_by("item", "freq").alias("item")))
    path = new_work_dir(baskets.sparkSession, "basket-rules")
    keyed.write.parquet(path)
    keyed = baskets.sparkSession.read.parquet(path)
    applies = (~F.array_contains("items", F.col("consequent"))
               & F.forall("antecedent", lambda item: F.array_contains("items", item)))
    return (baskets.withColumn("item", F.explode("items")).join(keyed, "item").where(applies)
            .groupBy("invoice_no", F.col("consequent").alias("stock_code"))
            .agg(F.max("confidence").alias("confidence")))


def labelled_itemsets(itemsets: DataFrame) -> DataFrame:
    """Itemsets as text labels such as ``[20725,POST]``: ``(label, freq)``."""
    return itemsets.select(bracket_label("items").alias("label"), "freq")


def describe_rules(rules: DataFrame, lines: DataFrame) -> DataFrame:
    """Label both sides of each rule with product descriptions.

    Only the products that occur in rules are described (a semi-join against
    that small set before the description aggregate), and labels are built by
    joins, never one lookup per item.  Output: ``(antecedent, consequent,
    antecedent_label, consequent_label, confidence)``.
    """
    rule_items = (rules.select(F.explode(F.array_union("antecedent", F.array("consequent")))
                               .alias("stock_code")).distinct())
    described = item_descriptions(
        lines.join(rule_items, "stock_code", "left_semi"))
    keyed = rules.select("antecedent", "consequent", "confidence")
    left = (keyed.select("antecedent", "consequent",
                         F.posexplode("antecedent").alias("pos", "stock_code"))
            .join(described, "stock_code")
            .groupBy("antecedent", "consequent")
            .agg(F.array_sort(F.collect_list(F.struct("pos", "description"))).alias("parts"))
            .select("antecedent", "consequent",
                    bracket_label(F.transform("parts", lambda p: p["description"]), sort=False)
                    .alias("antecedent_label")))
    right = described.select(F.col("stock_code").alias("consequent"),
                             F.concat(F.lit("["), F.col("description"), F.lit("]"))
                             .alias("consequent_label"))
    return (keyed.join(left, ["antecedent", "consequent"]).join(right, "consequent")
            .select("antecedent", "consequent", "antecedent_label", "consequent_label",
                    "confidence"))
