"""Customer jobs over a data folder holding ``invoice_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import customers as cu
from tidewater.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoice_lines")


_DATED_SQL = r"""
WITH dated AS (
  SELECT *, try_strptime(invoice_date, '%m/%d/%Y %H:%M') AS time, invoice_no NOT LIKE 'C%' AS sale,
         quantity * CASE WHEN isfinite(unit_price) THEN CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(18,2)) ELSE 0 END AS value
  FROM invoice_lines
  WHERE invoice_no IS NOT NULL AND regexp_full_match(invoice_date, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
    AND try_strptime(invoice_date, '%m/%d/%Y %H:%M') IS NOT NULL)
"""


def customer_segment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers scored from 1 to 5 by recency, frequency and value of their orders."""
    return cu.customer_segments(_lines(spark, data_dir))


CUSTOMER_SEGMENTS_SQL = _DATED_SQL + """,
c AS (SELECT customer_id, CAST(max(time) FILTER (sale) AS DATE) AS last_order,
             count(DISTINCT invoice_no) FILTER (sale) AS orders, CAST(sum(value) AS DECIMAL(20,2)) AS spend
      FROM dated WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) FILTER (sale) > 0)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_order) - 1) // count(*) OVER () AS INT) AS recency,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INT) AS frequency,
       CAST(1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER () AS INT) AS monetary
FROM c
"""


def customer_retention_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the customers won in each month still buy in the months after."""
    return cu.customer_retention(_lines(spark, data_dir))


CUSTOMER_RETENTION_SQL = _DATED_SQL + """,
m AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', time) AS DATE) AS month
      FROM dated WHERE sale AND customer_id IS NOT NULL),
f AS (SELECT customer_id, month, min(month) OVER (PARTITION BY customer_id) AS cohort FROM m),
n AS (SELECT cohort, month, count(*) AS customers FROM f GROUP BY ALL)
SELECT cohort, CAST(datediff('month', cohort, month) AS INT) AS months_later, customers,
       customers / max(customers) FILTER (month = cohort) OVER (PARTITION BY cohort) AS share
FROM n
"""


def sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, customers and revenue by country and month, with all totals."""
    return cu.sales_report(_lines(spark, data_dir))


SALES_REPORT_SQL = _DATED_SQL + """
SELECT country, CAST(date_trunc('month', time) AS DATE) AS month, count(DISTINCT invoice_no) FILTER (sale) AS orders,
       count(DISTINCT customer_id) FILTER (sale) AS customers, CAST(sum(value) AS DECIMAL(20,2)) AS revenue
FROM dated GROUP BY CUBE (country, CAST(date_trunc('month', time) AS DATE))
"""


def follow_up_purchase_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that customers come back for, after which others."""
    return cu.follow_up_purchases(_lines(spark, data_dir))


FOLLOW_UP_PURCHASES_SQL = _DATED_SQL + """,
s AS (SELECT * FROM dated WHERE sale AND customer_id IS NOT NULL AND stock_code IS NOT NULL),
b AS (SELECT customer_id, stock_code, min(time) AS first, max(time) AS last FROM s GROUP BY ALL),
n AS (SELECT stock_code, count(*) AS buyers FROM b GROUP BY ALL),
d AS (SELECT stock_code, coalesce(min(description), stock_code) AS description FROM s GROUP BY stock_code),
p AS (SELECT x.stock_code AS first_code, y.stock_code AS next_code, count(*) AS customers
      FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.first < y.last GROUP BY ALL)
SELECT first_code, d1.description AS first_description, next_code, d2.description AS next_description,
       customers, customers / buyers AS confidence
FROM p JOIN n ON n.stock_code = first_code JOIN d d1 ON d1.stock_code = first_code JOIN d d2 ON d2.stock_code = next_code
WHERE customers >= ceil(0.02 * (SELECT count(DISTINCT customer_id) FROM s)) AND customers / buyers >= 0.4
"""
