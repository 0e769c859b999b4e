"""Invoice caches kept filled while invoices and their lines arrive as streams.

The batch job (``plans.invoices.fill_caches``) computes the caches from the
complete tables. Here headers and lines arrive in any order and late lines
must still count, so the stream keeps, in Spark's state store, the additive
parts of the computation per invoice:

* the untaxed sum of line amounts, in integer cents;
* the tax base per distinct tax, in integer cents, with the tax's rate;
* the header (state, company and stored caches).

These are running sums of a built-in streaming aggregation, so every
micro-batch is combined map-side before its shuffle: an invoice with a third of
all lines never reaches one task as raw rows. Each micro-batch appends the
updated sums, tagged with the batch id, to a store. A batch replayed
after a failure writes the same rows again under the same id, which readers
treat as one. The non-additive parts (rounding each tax, choosing which
invoices are filled) are applied when the caches are read, from the latest
sums, so the result never depends on arrival order.

The store is a compact base with one row per sum, and the changes since:
``base/<n>`` holds the latest sums of all batches before batch ``n``, and
``changes/<n>`` those of the batches from ``n`` on. After a number of batches the
next one first writes a new base. Readers open the newest finished base and its
changes only, so a read costs the same however long the stream has run. Older
folders are never needed again; a retention rule of the storage may remove them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlift.plans.invoices import (CACHE_COLUMNS, INVOICE_AMOUNT_CACHE_SQL, MONEY, line_amount,
                                      tax_rates)
from ledgerlift.session import fingerprint, output_dir
from ledgerlift.sources.tables import (finished_copy, hadoop_fs, read_table, read_table_stream,
                                       write_once)

# Invoice states whose empty caches are filled.
FILLED_STATES = ("posted", "paid")
# Decimal types of the batch computation, so both round the same values.
BASE = "decimal(34,2)"
RATE = "decimal(20,8)"
# Micro-batches between two compact bases of the store.
BATCHES_PER_BASE = 50


def header_contributions(invoices: DataFrame) -> DataFrame:
    """One ``kind='h'`` row per invoice header."""
    nothing = F.lit(None)
    return invoices.select(
        F.col("invoice_id"), F.lit("h").alias("kind"), F.col("state").alias("doc_state"),
        F.col("company"), F.col("untaxed_amount_cache").alias("untaxed_cache"),
        F.col("tax_amount_cache").alias("tax_cache"), F.col("total_amount_cache").alias("total_cache"),
        nothing.cast("bigint").alias("tax"), nothing.cast("decimal(20,8)").alias("rate"),
        nothing.cast("bigint").alias("cents"))


def line_contributions(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Per line: one ``kind='u'`` row with its amount in cents, and one ``kind='t'`` row per
    distinct non-NULL tax it lists, carrying the tax's rate (NULL for unknown taxes)."""
    cents = (line_amount(F.col("quantity"), F.col("unit_price")) * 100).cast("bigint")
    kinds = F.concat(
        F.array(F.struct(F.lit("u").alias("kind"), F.lit(None).cast("bigint").alias("tax"))),
        F.transform(F.filter(F.array_distinct("taxes"), lambda t: t.isNotNull()),
                    lambda t: F.struct(F.lit("t").alias("kind"), t.alias("tax"))))
    exploded = lines.select(F.col("invoice").alias("invoice_id"), cents.alias("cents"),
                            F.explode(kinds).alias("k"))
    rated = exploded.join(rates.withColumnRenamed("tax", "_rate_tax"),
                          F.col("k.tax") == F.col("_rate_tax"), "left")
    nothing = F.lit(None)
    return rated.select(
        "invoice_id", F.col("k.kind").alias("kind"), nothing.cast("string").alias("doc_state"),
        nothing.cast("bigint").alias("company"), nothing.cast(MONEY).alias("untaxed_cache"),
        nothing.cast(MONEY).alias("tax_cache"), nothing.cast(MONEY).alias("total_cache"),
        F.col("k.tax").alias("tax"), F.col("rate").cast("decimal(20,8)").alias("rate"), "cents")


def running_sums(facts: DataFrame) -> DataFrame:
    """Per ``(invoice, kind, tax)``: summed cents, the tax rate and the header fields."""
    return facts.groupBy("invoice_id", "kind", "tax").agg(
        F.sum("cents").alias("cents"),
        F.max("rate").alias("rate"),
        F.max(F.struct("doc_state", "company", "untaxed_cache", "tax_cache", "total_cache"))
        .alias("header"))


def _newest_base(spark: SparkSession, sink_path: str) -> tuple[int, str | None]:
    """Number and path of the newest finished base; 0 and None before the first one."""
    folder, fs = hadoop_fs(spark, f"{sink_path}/base")
    names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    for name in sorted(names, key=int, reverse=True):
        path = finished_copy(spark, f"{sink_path}/base/{name}")
        if path:
            return int(name), path
    return 0, None


def latest_sums(spark: SparkSession, sink_path: str) -> DataFrame:
    """One row per sum with its latest value, from the newest base and the changes since."""
    number, base = _newest_base(spark, sink_path)
    changes, fs = hadoop_fs(spark, f"{sink_path}/changes/{number}")
    # A stop right after a new base leaves it without changes.
    paths = [p for p in (base, changes.toString() if fs.exists(changes) else None) if p]
    return spark.read.parquet(*paths).groupBy("invoice_id", "kind", "tax").agg(
        F.max_by(F.struct("cents", "rate", "header"), "batch_id").alias("v"),
        F.max("batch_id").alias("batch_id")).select("invoice_id", "kind", "tax", "v.*", "batch_id")


def _append_batch(sink_path: str, batches_per_base: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        number, _ = _newest_base(spark, sink_path)
        if batch_id - number >= batches_per_base:
            # All earlier batches are complete here. An unfinished base is ignored and written anew.
            write_once(spark, latest_sums(spark, sink_path), f"{sink_path}/base/{batch_id}")
            number = batch_id
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("append").parquet(f"{sink_path}/changes/{number}"))
    return write


def start_cache_stream(invoices: DataFrame, lines: DataFrame, registry: DataFrame,
                       sink_path: str, checkpoint_path: str,
                       trigger: dict[str, object] | None = None,
                       batches_per_base: int = BATCHES_PER_BASE) -> StreamingQuery:
    """Start the stream that keeps invoice caches filled.

    ``invoices`` and ``lines`` are streaming DataFrames with the columns of the
    ``invoices`` and ``invoice_lines`` tables; ``registry`` is the static
    ``model_data`` table holding tax rates. Updated sums are appended to
    ``sink_path``, which gets a new compact base every ``batches_per_base`` batches;
    read the current caches with :func:`current_caches`.
    """
    rates = tax_rates(registry)
    facts = header_contributions(invoices).unionByName(line_contributions(lines, rates))
    writer = (running_sums(facts).writeStream.outputMode("update")
              .foreachBatch(_append_batch(sink_path, batches_per_base))
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def current_caches(spark: SparkSession, sink_path: str) -> DataFrame:
    """Every invoice's caches from the latest sums the stream wrote.

    Posted or paid invoices with an empty stored cache get the computed
    amounts (0 without lines); others keep their stored caches. Columns:
    invoice id, company, the three caches and ``filled``.
    """
    latest = latest_sums(spark, sink_path)
    headers = latest.filter(F.col("kind") == "h").select("invoice_id", "header.*")
    untaxed = latest.filter(F.col("kind") == "u").select(
        "invoice_id", (F.col("cents").cast("decimal(38,0)") / 100).cast(BASE).alias("untaxed"))
    base = (F.col("cents").cast("decimal(38,0)") / 100).cast(BASE)
    taxed = (latest.filter(F.col("kind") == "t")
             .select("invoice_id",
                     F.round(base * F.coalesce(F.col("rate").cast(RATE), F.lit(0)), 2)
                     .alias("tax"))
             .groupBy("invoice_id").agg(F.sum("tax").alias("tax")))
    joined = headers.join(untaxed, "invoice_id", "left").join(taxed, "invoice_id", "left")
    zero = F.lit(0).cast(MONEY)
    u = F.coalesce(F.col("untaxed").cast(MONEY), zero)
    t = F.coalesce(F.col("tax").cast(MONEY), zero)
    filled = F.col("doc_state").isin(*FILLED_STATES) & F.col("untaxed_cache").isNull()
    return joined.select(
        "invoice_id", "company",
        F.when(filled, u).otherwise(F.col("untaxed_cache")).alias("untaxed_amount_cache"),
        F.when(filled, t).otherwise(F.col("tax_cache")).alias("tax_amount_cache"),
        F.when(filled, (u + t).cast(MONEY)).otherwise(F.col("total_cache"))
        .alias("total_amount_cache"),
        filled.alias("filled"))


def snapshot_caches(spark: SparkSession, sink_path: str, folder: str) -> str:
    """Write the current caches (latest sums per invoice, reduced) once under ``folder``.

    The copy holds finished caches, so its readers need not round taxes or join headers.
    """
    path, _ = write_once(spark, current_caches(spark, sink_path), folder)
    return path


def invoice_cache_stream(spark: SparkSession, root: str) -> DataFrame:
    """Run the cache stream over the extract's invoice tables until no file is left.

    Progress lives in the session's output location, so a second run
    resumes, finds nothing new and returns the same caches.
    """
    base = output_dir(spark, f"invoice_cache_stream/v3-{fingerprint(root)}")
    query = start_cache_stream(
        read_table_stream(spark, root, "invoices"),
        read_table_stream(spark, root, "invoice_lines"),
        read_table(spark, root, "model_data", ["model", "db_id", "fs_values"]),
        sink_path=f"{base}/caches", checkpoint_path=f"{base}/checkpoint")
    query.awaitTermination()
    return current_caches(spark, f"{base}/caches").select("invoice_id", *CACHE_COLUMNS)


# The stream's final state is the batch result: the same statement states both.
INVOICE_CACHE_STREAM_SQL = INVOICE_AMOUNT_CACHE_SQL
