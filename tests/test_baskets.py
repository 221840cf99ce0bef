import pytest

from tests.helpers import assert_same_rows, duck_connection, rows_of_duck, rows_of_spark
from tidewater.operators import baskets as mb
from tidewater.plans import baskets

CASES = [
    (baskets.complete_invoice_line_listing, baskets.COMPLETE_INVOICE_LINES_SQL),
    (baskets.invoice_basket_listing, baskets.INVOICE_BASKETS_SQL),
    (baskets.frequent_itemset_listing, baskets.FREQUENT_ITEMSETS_SQL),
    (baskets.labelled_itemset_listing, baskets.LABELLED_ITEMSETS_SQL),
    (baskets.association_rule_listing, baskets.ASSOCIATION_RULES_SQL),
    (baskets.item_description_listing, baskets.ITEM_DESCRIPTIONS_SQL),
    (baskets.basket_rules_report, baskets.BASKET_RULES_REPORT_SQL),
    (baskets.basket_offer_listing, baskets.BASKET_OFFERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=lambda x: getattr(x, "__name__", "sql"))
def test_basket_jobs_match_sql(spark, data_dir, job, sql):
    con = duck_connection(data_dir)
    assert_same_rows(rows_of_spark(job(spark, data_dir)), rows_of_duck(con, sql))


def _lines(spark, baskets_by_invoice, descriptions=None):
    descriptions = descriptions or {}
    rows = []
    for inv, items in baskets_by_invoice.items():
        for it in items:
            for d in descriptions.get(it, [it.upper()]):
                rows.append((inv, it, d))
    return spark.createDataFrame(rows, "invoice_no string, stock_code string, description string")


def test_small_mining_example(spark):
    lines = _lines(spark, {"1": "ab", "2": "abc", "3": "ac", "4": "a", "5": "ad"})
    mining = mb.mine_itemsets(spark, mb.build_baskets(lines), min_support=0.3)
    sets = {(tuple(r["items"]), r["freq"]) for r in mining.itemsets.collect()}
    assert sets == {(("a",), 5), (("b",), 2), (("c",), 2), (("a", "b"), 2), (("a", "c"), 2)}
    rules = {(tuple(r.antecedent), r.consequent, round(r.confidence, 6))
             for r in mb.association_rules(mining, 0.4).collect()}
    assert rules == {(("a",), "b", 0.4), (("a",), "c", 0.4), (("b",), "a", 1.0), (("c",), "a", 1.0)}


def test_rules_match_spark_fpgrowth_rules(spark, data_root):
    from pyspark.ml.fpm import FPGrowth
    lines = spark.read.parquet(f"{data_root}/sf0.01/invoice_lines.parquet")
    b = mb.build_baskets(lines)
    mine = mb.mine_itemsets(spark, b, 0.02)
    ours = {(tuple(r.antecedent), r.consequent, round(r.confidence, 9), round(r.lift, 9), round(r.support, 9))
            for r in mb.association_rules(mine, 0.4).collect()}
    model = FPGrowth(itemsCol="items", minSupport=0.02, minConfidence=0.4).fit(b)
    theirs = {(tuple(sorted(r.antecedent)), r.consequent[0], round(r.confidence, 9), round(r.lift, 9),
               round(r.support, 9)) for r in model.associationRules.collect()}
    assert ours == theirs and ours


def test_descriptions_minimum_or_code(spark):
    lines = _lines(spark, {"1": "ab", "2": "ab"},
                   {"a": [None, "z", "m"], "b": [None]})
    got = {tuple(r) for r in mb.item_descriptions(lines).collect()}
    assert got == {("a", "m"), ("b", "b")}
    mining = mb.mine_itemsets(spark, mb.build_baskets(lines), min_support=0.5)
    report = {(tuple(r.antecedent), r.consequent, r.antecedent_label, r.consequent_label)
              for r in mb.describe_rules(mb.association_rules(mining, 0.4), lines).collect()}
    assert report == {(("a",), "b", "[m]", "[b]"), (("b",), "a", "[b]", "[m]")}


def test_basket_width_limit_raises(spark):
    lines = _lines(spark, {"1": "abcd", "2": "ab"})
    with pytest.raises(ValueError):
        mb.mine_itemsets(spark, mb.build_baskets(lines), 0.5, max_basket_size=3)
    assert mb.mine_itemsets(spark, mb.build_baskets(lines), 0.5, max_basket_size=4).baskets == 2


def test_descriptions_by_an_order_column(spark):
    lines = spark.createDataFrame(
        [("1", "a", None, 1), ("2", "a", "z", 2), ("3", "a", "m", 3), ("4", "b", None, 1)],
        "invoice_no string, stock_code string, description string, seq int")
    got = {tuple(r) for r in mb.item_descriptions(lines, order_by="seq").collect()}
    assert got == {("a", "z"), ("b", "b")}


def test_offers_are_what_the_basket_lacks(spark):
    lines = _lines(spark, {"1": "abc", "2": "abc", "3": "ab", "4": "c", "5": "d"})
    baskets_ = mb.build_baskets(lines)
    got = {(r.invoice_no, r.stock_code, round(r.confidence, 6))
           for r in mb.basket_offers(mb.mine_itemsets(spark, baskets_, 0.4), baskets_).collect()}
    assert got == {("3", "c", 0.666667), ("4", "a", 0.666667), ("4", "b", 0.666667)}


def test_offers_do_not_move_baskets_once_per_item(spark):
    baskets_ = mb.build_baskets(_lines(spark, {"1": "abc", "2": "abc", "3": "ab", "4": "c", "5": "d"}))
    offers = mb.basket_offers(mb.mine_itemsets(spark, baskets_, 0.4), baskets_)
    plan = offers._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and plan.count("Exchange hashpartitioning") == 1


def test_offers_for_odd_baskets(spark):
    mining = mb.mine_itemsets(spark, mb.build_baskets(_lines(spark, {"1": "abc", "2": "abc", "3": "ab"})), 0.4)
    odd = spark.createDataFrame([("1", None), ("2", []), ("3", ["a", None]), ("4", ["x"]), (None, ["a", "b"]), ("5", ["b"]), ("5", ["c", "a"])],
                                "invoice_no string, items array<string>")
    got = {(r.invoice_no, r.stock_code, round(r.confidence, 6)) for r in mb.basket_offers(mining, odd).collect()}
    assert got == {(None, "c", 0.666667), ("5", "a", 1.0), ("5", "b", 1.0), ("5", "c", 0.666667)}
    none = mb.mine_itemsets(spark, mb.build_baskets(_lines(spark, {"1": "a", "2": "b"})), 0.9)
    assert mb.basket_offers(none, odd).collect() == []
