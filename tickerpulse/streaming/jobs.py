"""Structured Streaming jobs: extraction, live heat, archive, follows and consumers.

Each ``run_*`` function drains a landed feed through one streaming query and
returns the job's result read back from its sinks; given ``processing_time``
(for example ``"60 seconds"``) it instead starts the query on that trigger and
returns the running ``StreamingQuery``. Every output is written
per batch id with dynamic partition overwrite, so a replayed batch (after a
failure between writing and committing) replaces its own rows instead of
adding them again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickerpulse.functions import rules as R
from tickerpulse.functions.timecols import BUSINESS_OFFSET_HOURS, hour_of, local_date, minute_of
from tickerpulse.operators import envelopes, extract, follows, heat, heat_store, ingest, offsets, resolve, sinks
from tickerpulse.sources import relay
from tickerpulse.sources.tables import SCHEMAS
from tickerpulse.streaming.runner import run_to_completion, start_stream, write_batch


def land_feed(df: DataFrame, path: str, by: str = "arrival", offset_hours: int = BUSINESS_OFFSET_HOURS,
              mode: str = "overwrite") -> None:
    """Land a table as one folder of Parquet files per business day of ``by``.

    The file source then sees the feed as a series of arrivals it can take in
    order (one day per micro-batch with ``maxFilesPerTrigger``).
    """
    # A day's rows are brought together, so there are few files, but a day holding a
    # large share of the feed is still written by many tasks.
    (df.withColumn("land_day", local_date(by, offset_hours)).hint("rebalance", F.col("land_day"))
     .sortWithinPartitions("land_day", by).write.mode(mode).partitionBy("land_day").parquet(path))


def read_landed(spark: SparkSession, path: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A landed feed folder as a file stream with the table's declared schema."""
    schema = T.StructType(list(SCHEMAS[table].fields) + [T.StructField("land_day", T.DateType())])
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(path)


# ------------------------------------------------------------------ extraction

def run_extract_hits(spark: SparkSession, landed: str, rules_df: DataFrame, allowed: DataFrame,
                     out: str, checkpoint: str,
                     processing_time: str | None = None) -> DataFrame | StreamingQuery:
    """Streaming extractor: hits by the last matching rule, keyed per batch.

    Writes hits, keyed store messages (one-day expiry) and the relay branch
    (allow-listed clicks packed into envelopes) for every batch.
    """
    rules = R.load_rules(rules_df)
    hosts = ingest.allowed_host_list(allowed).cache()

    def handle(batch: DataFrame, batch_id: int) -> None:
        clicks = batch.drop("land_day")
        h = extract.extract_hits(clicks.select("ad", "ts", "host", "uri", "srcip", "arrival"), rules)
        keyed = extract.with_hit_key(h, prefix=f"{batch_id}-").select(
            "ad", "ts", "srcip", "token", "rule_id", "action", "hit_key").persist()
        write_batch(keyed, f"{out}/hits", batch_id)
        value = envelopes.hit_value(F.col("token"), F.col("ts"), F.col("rule_id"))
        write_batch(keyed.select(F.col("hit_key").alias("key"),
                                  envelopes.keyed_message("hits", 1, F.col("hit_key"), value).alias("value")),
                     f"{out}/messages", batch_id)
        kept = ingest.keep_allowed_hosts(clicks, hosts)
        packed = kept.select(envelopes.pack(
            [F.col(c).cast("string") if c != "ts" else F.unix_millis("ts").cast("string")
             for c in ("ad", "ts", "host", "uri", "referrer", "ua", "cookie")],
            F.col("keyword"), F.pmod(F.xxhash64("ad", "ts", "uri"), F.lit(500)).cast("int")).alias("envelope"))
        write_batch(packed, f"{out}/relay", batch_id)
        keyed.unpersist()

    stream = read_landed(spark, landed, "click_log")
    if processing_time:
        return start_stream(stream, handle, checkpoint, "extract_hits", processing_time)
    run_to_completion(stream, handle, checkpoint, "extract_hits")
    return spark.read.parquet(f"{out}/hits").drop("batch_id")


# -------------------------------------------------------------------- live heat

def run_live_heat(spark: SparkSession, landed: str, rules_df: DataFrame, instruments_path: str,
                  out: str, checkpoint: str, offset_hours: int = BUSINESS_OFFSET_HOURS,
                  processing_time: str | None = None) -> DataFrame | StreamingQuery:
    """Live minute heat: each batch's counts are added to their own (event) minute.

    Per batch: resolve against the stock dimension (re-read when a batch
    starts a new business day), drop searches from the future, add the
    batch's counts to the stored heat table, and publish per-minute totals, the
    newest minute and one heat message per action for the batch. The heat table
    has a folder for each business day, so the day roll at midnight is a new
    folder and history stays; ``live_heat_tables`` reads the tables made from it.
    """
    add = _heat_writer(spark, rules_df, instruments_path, out, offset_hours)

    def handle(batch: DataFrame, batch_id: int) -> None:
        add(batch.select("ad", "ts", "host", "uri", "arrival"), batch.select(F.max("land_day")).first()[0], batch_id)

    stream = read_landed(spark, landed, "click_log")
    if processing_time:
        return start_stream(stream, handle, checkpoint, "live_heat", processing_time)
    run_to_completion(stream, handle, checkpoint, "live_heat")
    return heat_store.read_heat(spark, f"{out}/heat").drop("day")


def _heat_writer(spark: SparkSession, rules_df: DataFrame, instruments_path: str, out: str,
                 offset_hours: int) -> Callable[[DataFrame, dt.date | None, int], None]:
    """Adds the heat of a batch of clicks to all tables under ``out``; a new day reads the stock dimension again."""
    rules = R.load_rules(rules_df)
    dim = {"day": None, "df": None}

    def instruments_for(day: dt.date | None) -> DataFrame:
        if dim["df"] is None or dim["day"] != day:
            if dim["df"] is not None:
                dim["df"].unpersist()
            dim["df"] = spark.read.schema(SCHEMAS["instruments"]).parquet(instruments_path).cache()
            dim["day"] = day
        return dim["df"]

    def add(clicks: DataFrame, day: dt.date | None, batch_id: int) -> None:
        ev = resolve.resolve_exact(extract.extract_hits(clicks, rules), instruments_for(day))
        future = (F.col("action") == "search") & (minute_of("ts") > minute_of("arrival"))
        inc = heat.minute_heat(ev.where(~future)).persist()
        heat_store.add_batch(inc, f"{out}/heat", batch_id, offset_hours)
        write_batch(heat.bucket_totals(inc), f"{out}/minute_totals", batch_id)
        write_batch(heat.freshness(inc), f"{out}/freshness", batch_id)
        write_batch(batch_message(inc, batch_id, offset_hours), f"{out}/messages", batch_id)
        inc.unpersist()

    return add


def run_bus_heat(spark: SparkSession, messages: DataFrame, rules_df: DataFrame, instruments_path: str,
                 out: str, checkpoint: str, offset_hours: int = BUSINESS_OFFSET_HOURS,
                 processing_time: str | None = None) -> DataFrame | StreamingQuery:
    """Live minute heat from raw messages of the bus (``sources.logs.read_bus``).

    Each offset counts once, also when it returns in a later batch, and messages may come
    in any order. Those that are no clicks are set aside under ``rejects`` with their
    offset. Heat, totals and messages are written as by ``run_live_heat``.
    """
    add = _heat_writer(spark, rules_df, instruments_path, out, offset_hours)

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = offsets.take_new(batch, f"{out}/offsets", batch_id).persist()
        clicks = relay.bus_clicks(new)
        add(clicks.where("usable").select("ad", "ts", "host", "uri", "arrival"),
            new.select(F.max(local_date("arrival", offset_hours))).first()[0], batch_id)
        write_batch(clicks.where("NOT usable").select(*batch.columns), f"{out}/rejects", batch_id)
        offsets.record(new, f"{out}/offsets", batch_id)
        new.unpersist()

    if processing_time:
        return start_stream(messages, handle, checkpoint, "bus_heat", processing_time)
    run_to_completion(messages, handle, checkpoint, "bus_heat")
    return heat_store.read_heat(spark, f"{out}/heat").drop("day")


def batch_message(increments: DataFrame, batch_id: int, offset_hours: int = BUSINESS_OFFSET_HOURS) -> DataFrame:
    """One heat message per action for a micro-batch: every stock's heat added by the batch.

    The message is stamped with the batch's newest minute; its list holds at
    most one entry per listed stock.
    """
    per_stock = increments.groupBy("action", "code").agg(F.sum("count").alias("value"),
                                                          F.max("minute").alias("newest"))
    msgs = per_stock.groupBy("action").agg(
        F.max("newest").alias("minute"),
        F.sort_array(F.collect_list(F.struct("code", "value"))).alias("stock"))
    local = local_date("minute", offset_hours)
    body = F.to_json(F.struct(F.col("action").alias("stock_type"), F.lit(int(batch_id)).alias("batch"),
                              F.unix_seconds("minute").alias("stamp"), F.month(local).alias("month"),
                              F.dayofmonth(local).alias("day"), "stock"))
    return msgs.select("action", "minute", body.alias("value"))


def live_heat_tables(spark: SparkSession, out: str, offset_hours: int = BUSINESS_OFFSET_HOURS) -> DataFrame:
    """Today, history, totals, running totals and month cells of the live heat table."""
    return heat_store.heat_tables(heat_store.read_heat(spark, f"{out}/heat"), offset_hours)


# --------------------------------------------------------------------- archive

ARCHIVE_FIELDS = ("ad", "ua", "host", "uri", "referrer", "cookie", "keyword")


def run_relay_archive(spark: SparkSession, landed: str, out: str, checkpoint: str,
                      processing_time: str | None = None) -> DataFrame | StreamingQuery:
    """Checkpointed archive of the relay feed, filed by arrival day and hour.

    Each offset is archived once, however late and in whatever order files come:
    copies of a line share their arrival, so a batch looks its offsets up among
    those that other batches archived in the same hours. Each batch writes the
    archive and the keyword archive as tab-separated text under day and hour
    folders, and per-minute ingest counts.
    """
    stream = read_landed(spark, landed, "relay_lines")
    seen = f"{out}/seen_offsets"

    def unseen(lines: DataFrame, batch_id: int) -> DataFrame:
        lines = relay.distinct_offsets(lines).withColumn("slot", F.date_format("arrival", "yyyyMMddHH"))
        try:
            before = spark.read.schema("offset long, batch_id long, slot string").parquet(seen)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return lines
        slots = [r.slot for r in lines.select("slot").distinct().collect()]  # hours of one batch
        before = before.where((F.col("batch_id") != batch_id) & F.col("slot").isin(slots))
        return lines.join(before.select("slot", "offset"), ["slot", "offset"], "left_anti")

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = unseen(batch.drop("land_day"), batch_id).persist()
        write_batch(lines.select("offset", "slot"), seen, batch_id, partition_by=("slot",))
        rows = ingest.archive_rows(relay.parse_valid(lines)).persist()
        text = rows.select(F.concat_ws("\t", F.col("offset").cast("string"),
                                       F.unix_millis("ts").cast("string"), *ARCHIVE_FIELDS).alias("value"),
                           "day", "hour", "has_keyword")
        write_batch(text.drop("has_keyword"), f"{out}/archive", batch_id, fmt="text",
                     partition_by=("day", "hour"))
        write_batch(text.where("has_keyword").drop("has_keyword"), f"{out}/keywords", batch_id, fmt="text",
                     partition_by=("day", "hour"))
        write_batch(ingest.ingest_quality(lines), f"{out}/ingest_counts", batch_id)
        rows.unpersist()
        lines.unpersist()

    if processing_time:
        return start_stream(stream, handle, checkpoint, "relay_archive", processing_time)
    run_to_completion(stream, handle, checkpoint, "relay_archive")
    return read_archive(spark, f"{out}/archive")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read tab-separated archive files back into typed rows."""
    t = spark.read.text(path)
    p = F.split(F.col("value"), "\t", -1)
    cols = [F.get(p, i + 2).alias(n) for i, n in enumerate(ARCHIVE_FIELDS)]
    return t.select(F.get(p, 0).cast("bigint").alias("offset"),
                    F.timestamp_millis(F.get(p, 1).cast("bigint")).alias("ts"), *cols,
                    F.col("day").cast("date").alias("day"), F.col("hour").cast("int").alias("hour")
                    ).withColumn("has_keyword", F.col("keyword") != ingest.MISSING)


# --------------------------------------------------------------------- follows

def run_hourly_follows(spark: SparkSession, landed: str, instruments: DataFrame, out: str,
                       checkpoint: str,
                       processing_time: str | None = None) -> DataFrame | StreamingQuery:
    """Hourly follow job: each page is counted in exactly one batch.

    Per batch: follow counts per code and hour (stored by batch id), pages
    scanned per hour. The result (and the hourly totals, hottest stock and
    month table of deltas) are views over the summed counts.
    """
    listed = resolve.listed_codes(instruments).cache()

    def handle(batch: DataFrame, batch_id: int) -> None:
        pages = batch.drop("land_day")
        f = (follows.page_codes(pages).join(listed, "code", "left_semi")
             .groupBy("code", hour_of("ts").alias("hour")).agg(F.count(F.lit(1)).alias("count"))).persist()
        write_batch(follows.snapshot_counts(pages), f"{out}/pages_scanned", batch_id)
        if not f.isEmpty():
            write_batch(f, f"{out}/follow_increments", batch_id)
            publish_follow_views(spark, out)
        f.unpersist()

    stream = read_landed(spark, landed, "page_snapshots")
    if processing_time:
        return start_stream(stream, handle, checkpoint, "hourly_follows", processing_time)
    run_to_completion(stream, handle, checkpoint, "hourly_follows")
    return follows.follow_deltas(follow_counts(spark, out))


def publish_follow_views(spark: SparkSession, out: str) -> None:
    """Write the hourly totals, hottest stock per hour and month table of deltas after a batch."""
    for name, view in follow_views(spark, out).items():
        view.write.mode("overwrite").parquet(f"{out}/views/{name}")


def follow_counts(spark: SparkSession, out: str) -> DataFrame:
    """Follow counts summed over all stored batches."""
    return sinks.read_summed(spark, f"{out}/follow_increments", ["code", "hour"])


def follow_views(spark: SparkSession, out: str, offset_hours: int = BUSINESS_OFFSET_HOURS) -> dict[str, DataFrame]:
    """Hourly totals (written when positive), hottest stock per hour and the month table of deltas."""
    f = follow_counts(spark, out)
    deltas = follows.follow_deltas(f)
    totals = f.groupBy("hour").agg(F.sum("count").alias("total")).where(F.col("total") > 0)
    hottest = f.withColumn("action", F.lit("follow")).withColumnRenamed("hour", "minute")
    peak = heat.peak_stock(hottest.select("action", "code", "minute", "count"))
    month = heat.month_matrix(deltas.select(F.lit("follow").alias("action"), "code",
                                            F.col("hour").alias("minute"), F.col("delta").alias("count")),
                              offset_hours)
    return {"totals": totals, "peak": peak, "month": month}


# ---------------------------------------------------------------- consumers

MESSAGE_SCHEMA = "action string, minute timestamp, value string"


def run_daily_from_messages(spark: SparkSession, messages: str, out: str, checkpoint: str,
                            offset_hours: int = BUSINESS_OFFSET_HOURS,
                            processing_time: str | None = None,
                            files_per_batch: int | None = None) -> DataFrame | StreamingQuery:
    """Consumer of heat messages: per action, business day and code, the sum of values.

    Each batch stores its partial sums by batch id (a restart cannot count a
    message twice). A one-row pointer holds the newest day seen; when a batch
    brings a later day, the days from the previous newest up to the new one
    are closed: their sums (read with a filter on those days only) are written
    under ``closed_days``, replacing any earlier write of the same days. Closed
    days that a batch brings more messages for are written again. Once
    the stream ends the summed table holds every day.
    """
    stock = "array<struct<code:string,value:bigint>>"
    pointer = f"{out}/newest_day"

    def read_pointer(batch_id: int):
        try:
            row = spark.read.parquet(pointer).where(F.col("batch_id") < batch_id).orderBy(
                F.col("batch_id").desc()).first()
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return row.day if row is not None else None

    def handle(batch: DataFrame, batch_id: int) -> None:
        m = batch.select("action", "minute", "value")
        entries = F.explode(F.from_json(F.get_json_object("value", "$.stock"), stock))
        parts = (m.select("action", local_date("minute", offset_hours).alias("day"), entries.alias("e"))
                 .groupBy("action", "day", F.col("e.code").alias("code"))
                 .agg(F.sum("e.value").alias("count")))
        write_batch(parts, f"{out}/daily_increments", batch_id)
        batch_newest = m.select(F.max(local_date("minute", offset_hours))).first()[0]
        previous = read_pointer(batch_id)
        newest = max(d for d in (previous, batch_newest) if d is not None) if (previous or batch_newest) else None
        touched = [r.day for r in parts.select("day").distinct().collect() if r.day is not None and r.day < newest]
        if newest is not None and (touched or previous is None or newest > previous):
            # Days from the previous newest day up to, not including, the new
            # newest day, and earlier ones that this batch adds to.
            span = F.col("day") < F.lit(newest)
            if previous is not None:
                span = span & ((F.col("day") >= F.lit(previous)) | F.col("day").isin(touched))
            closing = (spark.read.parquet(f"{out}/daily_increments").where(span)
                       .groupBy("action", "day", "code").agg(F.sum("count").cast("bigint").alias("count")))
            (closing.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("day").parquet(f"{out}/closed_days"))
        if newest is not None:
            (spark.createDataFrame([(int(batch_id), newest)], "batch_id long, day date")
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch_id").parquet(pointer))

    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    stream = reader.json(messages)
    if processing_time:
        return start_stream(stream, handle, checkpoint, "daily_from_messages", processing_time)
    run_to_completion(stream, handle, checkpoint, "daily_from_messages")
    return sinks.read_summed(spark, f"{out}/daily_increments", ["action", "day", "code"])


def run_batch_total_deltas(spark: SparkSession, landed: str, rules_df: DataFrame, instruments: DataFrame,
                           out: str, checkpoint: str,
                           processing_time: str | None = None,
                           files_per_batch: int | None = None) -> DataFrame | StreamingQuery:
    """Change of each stock's batch total between consecutive non-empty batches.

    Each batch stores its totals per (action, code); its deltas are taken
    against the newest earlier batch that had any (a stock missing on one
    side counts as zero).
    """
    rules = R.load_rules(rules_df)
    inst = instruments.cache()

    def handle(batch: DataFrame, batch_id: int) -> None:
        h = extract.extract_hits(batch.select("ad", "ts", "host", "uri", "arrival"), rules)
        totals = (resolve.resolve_exact(h, inst).groupBy("action", "code")
                  .agg(F.count(F.lit(1)).alias("count")).persist())
        if totals.isEmpty():
            totals.unpersist()
            return
        path = f"{out}/batch_totals"
        # One row for each non-empty batch, so finding the previous
        # one never scans stored totals, also when this batch runs again.
        pointer = f"{out}/last_batch"
        try:
            prev_id = spark.read.parquet(pointer).where(F.col("batch_id") < batch_id).agg(F.max("batch_id")).first()[0]
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            prev_id = None
        if prev_id is None:
            prev = totals.limit(0).select("action", "code", F.col("count").alias("prev"))
        else:
            prev = (spark.read.parquet(f"{path}/batch_id={prev_id}")
                    .select("action", "code", F.col("count").alias("prev")))
        cur = totals.select("action", "code", F.col("count").alias("cur"))
        deltas = (cur.join(prev, ["action", "code"], "full_outer")
                  .select("action", "code", F.coalesce("cur", F.lit(0)).alias("count"),
                          (F.coalesce("cur", F.lit(0)) - F.coalesce("prev", F.lit(0))).alias("delta"),
                          F.lit(prev_id).cast("bigint").alias("previous_batch")))
        write_batch(deltas, f"{out}/deltas", batch_id)
        write_batch(totals, path, batch_id)
        write_batch(spark.createDataFrame([(True,)], "filled boolean"), pointer, batch_id)
        totals.unpersist()

    stream = read_landed(spark, landed, "click_log", files_per_batch)
    if processing_time:
        return start_stream(stream, handle, checkpoint, "batch_total_deltas", processing_time)
    run_to_completion(stream, handle, checkpoint, "batch_total_deltas")
    return spark.read.parquet(f"{out}/deltas")
