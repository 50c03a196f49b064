"""The streaming upsert equals the batch price table whatever the batch boundaries,
repeats and restarts; published tables are unchanged by a rerun."""

import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quantweave.io import QUOTES_SCHEMA
from quantweave.plans import catalog
from quantweave.sources.quotes import read_published
from quantweave.streaming import quotes as QS
from tests.compare import assert_same_rows


def _split_feed(data_dir, folder, parts, repeat_first=False):
    """Write the quote table as `parts` files in arrival order (as_of), optionally repeating one."""
    t = pq.read_table(f"{data_dir}/{folder}/quotes.parquet").sort_by("as_of")
    src = tempfile.mkdtemp(prefix="quote-feed-")
    n = t.num_rows
    step = -(-n // parts)
    for k in range(parts):
        pq.write_table(t.slice(k * step, step), f"{src}/part-{k:03d}.parquet")
    if repeat_first:
        pq.write_table(t.slice(0, step), f"{src}/part-{parts:03d}-repeat.parquet")
    return src


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stream_matches_batch_prices(spark, data_dir, folder):
    src = _split_feed(data_dir, folder, 4, repeat_first=True)
    base = tempfile.mkdtemp(prefix="quote-stream-")
    got = QS.run_quote_stream(spark, src, f"{base}/table", f"{base}/ckpt", max_files_per_trigger=1)
    want = catalog.daily_prices(spark, str(data_dir / folder))
    assert_same_rows(got.toPandas(), want.toPandas(), name="stream vs batch")
    quarantined = QS.read_quarantine(spark, f"{base}/table").count()
    # the repeated file's invalid rows are quarantined again, as delivered
    assert quarantined >= catalog.quote_quarantine(spark, str(data_dir / folder)).count()


def test_stream_restart_resumes_without_loss(spark, data_dir):
    src = _split_feed(data_dir, "sf0.001", 3)
    base = tempfile.mkdtemp(prefix="quote-stream-")
    # First run sees only part of the feed: move later files in afterwards.
    later = tempfile.mkdtemp(prefix="quote-feed-later-")
    import shutil
    shutil.move(f"{src}/part-002.parquet", f"{later}/part-002.parquet")
    QS.run_quote_stream(spark, src, f"{base}/table", f"{base}/ckpt", max_files_per_trigger=1)
    shutil.move(f"{later}/part-002.parquet", f"{src}/part-002.parquet")
    got = QS.run_quote_stream(spark, src, f"{base}/table", f"{base}/ckpt", max_files_per_trigger=1)
    want = catalog.daily_prices(spark, str(data_dir / "sf0.001"))
    assert_same_rows(got.toPandas(), want.toPandas(), name="restarted stream vs batch")


def test_catalog_stream_query(spark, data_dir):
    got = catalog.quote_stream_upsert(spark, str(data_dir / "sf0.001"))
    want = catalog.daily_prices(spark, str(data_dir / "sf0.001"))
    assert_same_rows(got.toPandas(), want.toPandas(), name="catalog stream")


def test_published_tables_are_stable_under_rerun(spark, data_dir):
    out = tempfile.mkdtemp(prefix="published-")
    catalog.publish_clean_tables(spark, str(data_dir / "sf0.001"), out)
    first = read_published(spark, f"{out}/daily_prices").toPandas()
    catalog.publish_clean_tables(spark, str(data_dir / "sf0.001"), out)
    second = read_published(spark, f"{out}/daily_prices").toPandas()
    assert_same_rows(second, first, name="rerun")
    want = catalog.daily_prices(spark, str(data_dir / "sf0.001")).toPandas()
    assert_same_rows(second.drop(columns=["year"]), want, name="published vs query")
    assert read_published(spark, f"{out}/quote_quarantine").count() == catalog.quote_quarantine(
        spark, str(data_dir / "sf0.001")).count()


def test_a_late_row_rewrites_one_cell(spark, data_dir, tmp_path):
    quotes = spark.read.schema(QUOTES_SCHEMA).parquet(str(data_dir / "sf0.001" / "quotes.parquet"))
    table = str(tmp_path)
    QS.merge_batch(quotes, 0, table)
    before = QS._manifest(spark, table)
    late = quotes.where("ticker = 'MKX' and trade_date = date'2019-05-06' and close > 0").limit(1)
    QS.merge_batch(late.withColumn("as_of", F.expr("timestamp'2030-01-01'")).withColumn("close", F.lit(1.5)), 1, table)
    after = QS._manifest(spark, table)
    changed = {cell for cell in after if after[cell] != before.get(cell)}
    assert len(before) > 156 and len(changed) == 1 and {month for month, _ in changed} == {201905}
    assert len(list(tmp_path.glob("bars/v=000000000001-*/month=*/bucket=*"))) == 1
    bars = QS.read_bars(spark, table)
    assert bars.count() == bars.select("ticker", "trade_date").distinct().count() and bars.where("close = 1.5").count() == 1
