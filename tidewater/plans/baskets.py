"""Market-basket jobs over a data folder holding ``invoice_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import baskets as mb
from tidewater.sources.tables import read_table

MIN_SUPPORT = 0.02
MIN_CONFIDENCE = 0.4


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoice_lines")


def _mining(spark: SparkSession, data_dir: str) -> mb.BasketMining:
    return mb.mine_itemsets(spark, mb.build_baskets(_lines(spark, data_dir)), MIN_SUPPORT)


def complete_invoice_line_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice lines with both an invoice number and a stock code."""
    return mb.complete_lines(_lines(spark, data_dir))


COMPLETE_INVOICE_LINES_SQL = """
SELECT invoice_no, stock_code FROM invoice_lines
WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL
"""


def invoice_basket_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sorted, duplicate-free basket of stock codes per invoice."""
    return mb.build_baskets(_lines(spark, data_dir))


INVOICE_BASKETS_SQL = """
SELECT invoice_no, list_sort(list_distinct(list(stock_code))) AS items FROM invoice_lines
WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL GROUP BY invoice_no
"""


def frequent_itemset_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product sets found together in at least 2% of invoices."""
    return _mining(spark, data_dir).itemsets


# Level-wise (Apriori) enumeration: each frequent set is extended by a larger
# product from the baskets that contain it, and kept while frequent.
_ITEMSETS_SQL = """
WITH RECURSIVE
b AS (SELECT DISTINCT invoice_no, stock_code FROM invoice_lines
      WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL),
n AS (SELECT count(DISTINCT invoice_no) AS baskets,
             ceil(0.02 * count(DISTINCT invoice_no)) AS m FROM b),
f1 AS (SELECT stock_code, count(*) AS freq FROM b GROUP BY stock_code
       HAVING count(*) >= (SELECT m FROM n)),
fb AS (SELECT b.invoice_no, b.stock_code FROM b JOIN f1 USING (stock_code)),
bl AS (SELECT invoice_no, list(stock_code) AS items FROM fb GROUP BY invoice_no),
sets(items, last, freq) AS (
  SELECT [stock_code], stock_code, freq FROM f1
  UNION ALL
  SELECT list_append(s.items, fb.stock_code), fb.stock_code, count(*)
  FROM sets s JOIN bl ON list_has_all(bl.items, s.items)
  JOIN fb ON fb.invoice_no = bl.invoice_no AND fb.stock_code > s.last
  GROUP BY s.items, fb.stock_code
  HAVING count(*) >= (SELECT m FROM n)),
fis AS (SELECT items, CAST(freq AS BIGINT) AS freq FROM sets)
"""
FREQUENT_ITEMSETS_SQL = _ITEMSETS_SQL + "SELECT items, freq FROM fis"


def labelled_itemset_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent itemsets rendered as ``[a,b]`` labels with their frequency."""
    return mb.labelled_itemsets(_mining(spark, data_dir).itemsets)


LABELLED_ITEMSETS_SQL = _ITEMSETS_SQL + (
    "SELECT '[' || array_to_string(items, ',') || ']' AS label, freq FROM fis")


def association_rule_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules with one consequent and confidence of at least 0.4."""
    return mb.association_rules(_mining(spark, data_dir), MIN_CONFIDENCE)


_RULES_SQL = _ITEMSETS_SQL + """,
cand AS (SELECT items AS whole, freq AS fw, unnest(items) AS y FROM fis WHERE len(items) >= 2),
rules AS (
  SELECT list_filter(c.whole, lambda z: z <> c.y) AS antecedent, c.y AS consequent,
         c.fw / x.freq AS confidence,
         (c.fw / x.freq) / (s.freq / n.baskets) AS lift,
         c.fw / n.baskets AS support
  FROM cand c
  JOIN fis x ON x.items = list_filter(c.whole, lambda z: z <> c.y)
  JOIN fis s ON s.items = [c.y]
  CROSS JOIN n
  WHERE c.fw / x.freq >= 0.4)
"""
ASSOCIATION_RULES_SQL = _RULES_SQL + (
    "SELECT antecedent, consequent, confidence, lift, support FROM rules")


def item_description_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """One description per stock code for labelling reports."""
    return mb.item_descriptions(_lines(spark, data_dir))


_DESCRIPTIONS_SQL = """
SELECT stock_code, coalesce(min(description), stock_code) AS description
FROM invoice_lines WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL
GROUP BY stock_code
"""
ITEM_DESCRIPTIONS_SQL = _DESCRIPTIONS_SQL


def basket_rules_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Association rules with both sides labelled by product descriptions."""
    lines = _lines(spark, data_dir)
    rules = mb.association_rules(_mining(spark, data_dir), MIN_CONFIDENCE)
    return mb.describe_rules(rules, lines)


BASKET_RULES_REPORT_SQL = _RULES_SQL + f""",
d AS ({_DESCRIPTIONS_SQL}),
al AS (
  SELECT r.antecedent, r.consequent,
         '[' || string_agg(d.description, ',' ORDER BY t.code) || ']' AS antecedent_label
  FROM rules r, unnest(r.antecedent) AS t(code) JOIN d ON d.stock_code = t.code
  GROUP BY r.antecedent, r.consequent)
SELECT r.antecedent, r.consequent, al.antecedent_label,
       '[' || d.description || ']' AS consequent_label, r.confidence
FROM rules r JOIN al ON al.antecedent = r.antecedent AND al.consequent = r.consequent
JOIN d ON d.stock_code = r.consequent
"""


def basket_offer_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every invoice, the products to offer next, with their descriptions."""
    lines = _lines(spark, data_dir)
    offers = mb.basket_offers(_mining(spark, data_dir), mb.build_baskets(lines), MIN_CONFIDENCE)
    return (offers.join(mb.item_descriptions(lines), "stock_code")
            .select("invoice_no", "stock_code", "description", "confidence"))


BASKET_OFFERS_SQL = _RULES_SQL + f""",
d AS ({_DESCRIPTIONS_SQL}),
held AS (SELECT invoice_no, list(stock_code) AS items FROM b GROUP BY invoice_no)
SELECT h.invoice_no, d.stock_code, d.description, max(r.confidence) AS confidence
FROM held h JOIN rules r ON list_has_all(h.items, r.antecedent) AND NOT list_contains(h.items, r.consequent)
JOIN d ON d.stock_code = r.consequent
GROUP BY h.invoice_no, d.stock_code, d.description
"""
