"""Keep the clean price table current from the quote feed as a stream.

The feed is read with Structured Streaming (declared schema, any batch
size).  Each micro-batch is merged into a bar table keyed by (ticker,
trade_date):

* invalid rows go to the quarantine, in a folder per batch;
* valid rows are reduced to each bar's latest row (latest as_of, then larger
  close, then larger adjusted close) and merged with the stored bars of the
  same cells, a cell being a month and one of BUCKETS shares of the tickers:
  the merge keeps, per bar, the larger of the stored row and the new one, so
  late rows of any age are accepted and replays change nothing;
* only the cells a batch touches are rewritten, into a new folder named by the
  batch id and a token of the attempt.  A manifest then names the current
  folder of every cell; the batch becomes visible when the manifest's write
  completes (its `_SUCCESS` marker).

Nothing is overwritten or deleted.  A batch re-run after a failure writes a
new attempt built from the versions of earlier batches, identical to any
completed attempt of the same batch, and readers take one completed attempt
per batch; so the result does not depend on batch boundaries, repeats or
restarts.  No watermark is used: the state is the table itself, so no row
is ever dropped for lateness.

Readers take the folders that the newest completed manifest names; the clean price
(adjusted close for tickers that carry one, else close) is derived on read,
because a ticker's adjusted status depends on all of its current bars.
Superseded folders are left for the operator's retention policy.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantweave.io import QUOTES_SCHEMA
from quantweave.sources.quotes import current_bars, prices_from_bars, quote_quarantine, valid_quotes

BAR_COLUMNS = ["ticker", "trade_date", "as_of", "close", "adj_close", "volume"]
#: Shares into which the tickers of a month are dealt.
BUCKETS = 4
CELL = ["month", "bucket"]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _completed(spark: SparkSession, folder: str, prefix: str) -> dict[int, str]:
    """batch id -> path of one completed attempt, for children named '<prefix><id>-<token>'."""
    fs, p, jvm = _fs(spark, folder)
    if not fs.exists(p):
        return {}
    out: dict[int, str] = {}
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if not name.startswith(prefix) or not fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            continue
        bid = int(name[len(prefix):].split("-", 1)[0])
        path = f"{folder}/{name}"
        if bid not in out or path < out[bid]:
            out[bid] = path
    return out


def _manifest(spark: SparkSession, table_dir: str, before: int | None = None) -> dict[tuple[int, int], str]:
    """The current folder of every cell, as of the newest completed batch (below `before` if given).

    There are BUCKETS entries a month, however many bars.
    """
    done = {b: p for b, p in _completed(spark, f"{table_dir}/manifest", "batch=").items() if before is None or b < before}
    return {(r.month, r.bucket): r.folder for r in spark.read.parquet(done[max(done)]).collect()} if done else {}


def _with_cell(bars: DataFrame) -> DataFrame:
    month = F.year("trade_date") * 100 + F.month("trade_date")
    return bars.withColumn("month", month).withColumn("bucket", F.pmod(F.xxhash64("ticker"), F.lit(BUCKETS)).cast("int"))


def read_bars(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The stored bars, or None before the first batch with valid rows."""
    cells = _manifest(spark, table_dir)
    return spark.read.schema(_BAR_SCHEMA).parquet(*(f"{table_dir}/{folder}" for folder in cells.values())) if cells else None


def read_price_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The clean price table maintained by the stream."""
    bars = read_bars(spark, table_dir)
    if bars is None:
        return spark.createDataFrame([], "ticker string, date date, price double, close double, "
                                         "adj_close double, volume bigint, as_of timestamp")
    return prices_from_bars(bars)


def read_quarantine(spark: SparkSession, table_dir: str) -> DataFrame:
    """Quarantined rows: one completed attempt per batch."""
    paths = list(_completed(spark, f"{table_dir}/quarantine", "batch=").values())
    if not paths:
        return spark.createDataFrame([], "ticker string, trade_date date, as_of timestamp, close double, "
                                         "adj_close double, source string, reason string")
    return spark.read.parquet(*paths)


def merge_batch(batch: DataFrame, batch_id: int, table_dir: str) -> None:
    """Merge one micro-batch of raw quotes into the bar table and the quarantine."""
    spark = batch.sparkSession
    token = uuid.uuid4().hex
    batch = batch.persist()
    try:
        quote_quarantine(batch).write.mode("errorifexists").parquet(
            f"{table_dir}/quarantine/batch={batch_id:012d}-{token}")
        new = _with_cell(current_bars(valid_quotes(batch))).persist()
        try:
            touched = [tuple(r) for r in new.select(*CELL).distinct().collect()]  # at most BUCKETS a month
            if touched:
                cells, rows = _manifest(spark, table_dir, batch_id), new.select(*BAR_COLUMNS)
                stored = [f"{table_dir}/{cells[c]}" for c in touched if c in cells]
                if stored:
                    rows = current_bars(spark.read.schema(_BAR_SCHEMA).parquet(*stored).unionByName(rows))
                folder = f"bars/v={batch_id:012d}-{token}"
                rows = _with_cell(rows).hint("rebalance", *CELL).sortWithinPartitions(*CELL, "ticker", "trade_date")
                rows.write.mode("errorifexists").partitionBy(*CELL).parquet(f"{table_dir}/{folder}")
                cells |= {(month, bucket): f"{folder}/month={month}/bucket={bucket}" for month, bucket in touched}
                manifest = spark.createDataFrame([(*cell, at) for cell, at in cells.items()], "month int, bucket int, folder string")
                manifest.coalesce(1).write.mode("errorifexists").parquet(f"{table_dir}/manifest/batch={batch_id:012d}-{token}")
        finally:
            new.unpersist()
    finally:
        batch.unpersist()


def start_quote_stream(spark: SparkSession, source_path: str, table_dir: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the stream from raw quote files at `source_path` (a folder or glob)."""
    reader = spark.readStream.schema(QUOTES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(source_path)
    writer = stream.writeStream.foreachBatch(lambda df, bid: merge_batch(df, bid, table_dir)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_quote_stream(spark: SparkSession, source_path: str, table_dir: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume every available quote file, then return the clean price table."""
    q = start_quote_stream(spark, source_path, table_dir, checkpoint, max_files_per_trigger, True)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return read_price_table(spark, table_dir)


_BAR_SCHEMA = "ticker string, trade_date date, as_of timestamp, close double, adj_close double, volume bigint"
