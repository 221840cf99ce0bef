import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, duck_connection, rows_of_duck, rows_of_spark
from tidewater.operators import customers as cu
from tidewater.operators.ranks import share_limits
from tidewater.plans import customers

LINE = "invoice_no string, stock_code string, quantity int, invoice_date string, unit_price double, customer_id int"


@pytest.mark.parametrize("job,sql", [
    (customers.customer_segment_report, customers.CUSTOMER_SEGMENTS_SQL),
    (customers.customer_retention_report, customers.CUSTOMER_RETENTION_SQL),
    (customers.sales_report, customers.SALES_REPORT_SQL),
    (customers.follow_up_purchase_report, customers.FOLLOW_UP_PURCHASES_SQL),
], ids=["segments", "retention", "sales", "follow_ups"])
def test_customer_reports_match_sql(spark, data_dir, job, sql):
    assert_same_rows(rows_of_spark(job(spark, data_dir)), rows_of_duck(duck_connection(data_dir), sql))


def test_invoice_times(spark):
    written = {"2/28/2030 9:05": dt.datetime(2030, 2, 28, 9, 5), "12/1/2030 23:59": dt.datetime(2030, 12, 1, 23, 59),
               "2/30/2030 9:05": None, "13/1/2030 9:05": None, "1/2/2030 24:00": None, "1/2/2030": None,
               "1/2/2030 9:05\n": None, "2030-01-02 09:05": None, "": None, None: None}
    rows = spark.createDataFrame([(w,) for w in written], "w string").select("w", cu.invoice_time(F.col("w")).alias("t")).collect()
    assert {r.w: r.t for r in rows} == written


def test_equal_customers_score_the_same(spark):
    """Many customers with one order each, a few better ones, and a cancellation."""
    rows = [(f"{i}", "x", 1, "1/5/2030 8:00", 1.005, i) for i in range(8)]
    rows += [("90", "x", 2, "1/6/2030 8:00", 3.0, 8), ("91", "x", 2, "1/7/2030 8:00", 3.0, 8),
             ("C92", "x", -2, "1/9/2030 8:00", 3.0, 8), ("93", "x", 1, "1/6/2030 8:00", float("nan"), 9),
             ("C94", "x", 1, "1/6/2030 8:00", 1.0, 10)]
    got = {r.customer_id: r for r in cu.customer_segments(spark.createDataFrame(rows, LINE)).collect()}
    assert set(got) == set(range(10))
    assert {tuple(got[i])[1:] for i in range(8)} == {(dt.date(2030, 1, 5), 1, Decimal("1.01"), 1, 1, 1)}
    assert tuple(got[8])[1:] == (dt.date(2030, 1, 7), 2, Decimal("6.00"), 5, 5, 5)
    assert tuple(got[9])[1:] == (dt.date(2030, 1, 6), 1, Decimal("0.00"), 5, 1, 1)


def test_share_limits_are_exact(spark):
    for values in ([5], [1, 2], [3, 3, 3, 3, 9], list(range(101)) + [7] * 300):
        limits = share_limits(spark.createDataFrame([(v,) for v in values], "v int").repartition(7), "v")
        for value in set(values):
            below = sum(v < value for v in values)
            assert 1 + sum(value > limit for limit in limits) == 1 + 5 * below // len(values)
    assert share_limits(spark.createDataFrame([], "v int"), "v") == []
