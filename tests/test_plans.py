"""Plan properties that matter at scale: pruned scans, one reduction of the feed per job."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from quantweave.functions.columns import spread_groups
from quantweave.io import Tables
from quantweave.plans import catalog
from quantweave.sources import quotes as Q
from tests.compare import assert_same_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_quote_scan_reads_only_needed_columns(spark, data_dir):
    plan = _plan(Q.daily_prices(Tables(spark, str(data_dir / "sf0.001")).quotes))
    schema = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schema, plan
    for unused in ("note", "open", "high", "low", "source"):
        assert f"{unused}:" not in schema[0]


def test_bar_reduction_aggregates_before_the_shuffle(spark, data_dir):
    df = Q.daily_prices(Tables(spark, str(data_dir / "sf0.001")).quotes)
    plan = df._jdf.queryExecution().executedPlan().toString()
    # the partial aggregate sits below the first exchange
    assert "partial_max" in plan


def test_checkpointed_jobs_do_not_rescan_the_feed(spark, data_dir):
    for job in (catalog.risk_report, catalog.covariance_matrix, catalog.daily_returns):
        df = job(spark, str(data_dir / "sf0.001"))
        df.write.format("noop").mode("overwrite").save()
        assert "quotes.parquet" not in _plan(df)


def test_scans_of_the_stored_table_read_only_their_years(spark, data_dir, tmp_path):
    folder, table = str(data_dir / "sf0.001"), str(tmp_path / "prices")
    catalog.daily_prices(spark, folder, table)
    scans = {
        catalog.price_scan: {"start": "2020-03-01", "end": "2021-01-01"},
        catalog.benchmark_scan: {"start": "2020-03-01", "end": "2021-01-01"},
        catalog.five_year_lookback: {"as_of": "2021-01-01"},
    }
    for job, span in scans.items():
        got = job(spark, folder, **span, table_dir=table)
        plan = _plan(got)
        assert "quotes.parquet" not in plan and "PartitionFilters: [isnotnull(year" in plan and "GreaterThanOrEqual(date" in plan
        assert_same_rows(got.toPandas(), job(spark, folder, **span).toPandas(), name=job.__name__)


def test_groups_stay_spread_after_a_window_over_the_same_keys(spark):
    rows = spark.range(400).selectExpr("id % 40 AS k", "id").withColumn("n", F.count("*").over(Window.partitionBy("k")))
    # One row for each task that works on groups.
    tasks = spread_groups(rows, ["k"]).mapInPandas(lambda batches: (rows.head(1) for rows in batches), "k long, id long, n long")
    assert tasks.count() > 8
