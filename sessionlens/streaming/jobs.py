"""Structured Streaming versions of the cleaning and reporting jobs.

Landing lines arrive as Parquet files in one folder per log. Every job keeps
its progress (and any aggregate state) in a checkpoint folder, so it can be
stopped and started again at any point: a restart resumes at the first file
not yet committed. Each run here uses ``availableNow``: it processes what
has landed so far, in micro-batches, and stops.

Exactly-once output comes from three sinks:
  * the Parquet file sink, whose commit log makes appended rows visible
    exactly once (clean rows, rejects, late orders);
  * keyed tables (``state_table``), to which each micro-batch adds one row for
    every key in its own lines; readers merge a key's rows (kept session rows,
    per-session ad and order totals, carts), so no state is held between batches;
  * stored visits, from which each micro-batch counts the minutes it touches
    again (active visitors) or the hours that became final (hourly sessions),
    so no state is held between batches;
  * small complete-mode aggregates (per site and ad) rewritten by
    ``foreachBatch``; both are idempotent when a batch replays.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.functions.timefmt import hour_label
from sessionlens.operators import clean, events, reports, sessions
from sessionlens.schemas import FEATURES, LANDING_SCHEMA, LOG_NAMES, REASONS, REPORT_KEYS
from sessionlens.sources import table_set
from sessionlens.streaming.state_table import BATCH, Merge, read_state, write_changes


def read_feed(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of landing lines from the Parquet files landing in ``folder``.

    Each batch takes all files that have landed, or at most ``files_per_batch``."""
    feed = spark.readStream.schema(LANDING_SCHEMA)
    if files_per_batch:
        feed = feed.option("maxFilesPerTrigger", files_per_batch)
    return feed.parquet(folder)


def _run(queries) -> None:
    for q in queries:
        q.awaitTermination()
    for q in queries:
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))


def _append(df: DataFrame, path: str, checkpoint: str, name: str):
    return (
        df.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def _overwrite_each_batch(df: DataFrame, path: str, checkpoint: str, name: str):
    """Keep a complete-mode aggregate as a Parquet table, rewritten whole
    after each micro-batch (idempotent on replay)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return (
        df.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )


def _add_each_batch(rows: DataFrame, reduce: Merge, merge: Merge, path: str, key: str, checkpoint: str, name: str):
    """Keep what ``reduce`` makes of all rows as a keyed table: each batch adds what it makes
    of the batch's rows, and ``merge`` puts a key's rows together."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_changes(reduce(batch), path, key, batch_id, merge=merge)

    query = rows.writeStream.option("checkpointLocation", checkpoint).queryName(name).foreachBatch(write)
    return query.trigger(availableNow=True).start()


# ------------------------------------------------------------------ cleaning


def clean_stream(spark: SparkSession, feeds: dict[str, str], out_dir: str, checkpoint_dir: str) -> None:
    """Append each accepted line once to out_dir/<log> and each rejected
    line once to out_dir/rejects_<log>, for whatever has landed."""
    queries = []
    for log in LOG_NAMES:
        parsed = clean.parse_log(read_feed(spark, feeds[log]), log)
        queries.append(
            _append(
                clean.accepted(parsed, log),
                os.path.join(out_dir, log),
                os.path.join(checkpoint_dir, f"clean_{log}"),
                f"clean_{log}",
            )
        )
        queries.append(
            _append(
                clean.rejected(parsed, log),
                os.path.join(out_dir, f"rejects_{log}"),
                os.path.join(checkpoint_dir, f"rejects_{log}"),
                f"rejects_{log}",
            )
        )
    _run(queries)


def clean_stream_summary(spark: SparkSession, feeds: dict[str, str], out_dir: str) -> DataFrame:
    """Per log: landed lines, appended clean rows and rejects by reason."""
    parts = []
    for log in LOG_NAMES:
        lines = spark.read.schema(LANDING_SCHEMA).parquet(feeds[log]).agg(F.count("*").alias("lines"))
        acc = spark.read.parquet(os.path.join(out_dir, log)).agg(F.count("*").alias("accepted"))
        rej = spark.read.parquet(os.path.join(out_dir, f"rejects_{log}")).agg(
            F.count("*").alias("rejected"),
            *[F.count_if(F.col("reason") == r).alias(r) for r in REASONS],
        )
        both = (
            lines.select(F.lit(log).alias("log"), "lines")
            .unionByName(acc.select(F.lit(log).alias("log"), "accepted"), allowMissingColumns=True)
            .unionByName(rej.select(F.lit(log).alias("log"), "*"), allowMissingColumns=True)
            .groupBy("log")
            .agg(*[F.max(c).alias(c) for c in ["lines", "accepted", "rejected", *REASONS]])
        )
        parts.append(both)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------- aggregates


def feature_stats_stream(spark: SparkSession, feed: str, out_path: str, checkpoint: str) -> None:
    """Per (site, ad) feature means and sample deviations kept as state."""
    rows = clean.accepted(clean.parse_log(read_feed(spark, feed), "features"), "features")
    aggs = []
    for i, f in enumerate(FEATURES, start=1):
        aggs += [F.avg(f).alias(f"mean{i}"), F.stddev_samp(f).alias(f"sd{i}")]
    stats = rows.groupBy("site_id", "ad").agg(*aggs)
    _run([_overwrite_each_batch(stats, out_path, checkpoint, "feature_stats")])


def dedupe_stream(spark: SparkSession, feed: str, out_path: str, checkpoint: str) -> None:
    """The de-duplicated sessions table, kept by ssid: the kept row per
    key is the least (st_s, gr, browser, source) seen so far."""
    rows = clean.accepted(clean.parse_log(read_feed(spark, feed), "sessions"), "sessions")
    first = sessions.dedupe_sessions  # of kept rows, too, it keeps the first
    _run([_add_each_batch(rows, first, first, out_path, "ssid", checkpoint, "dedupe")])


def dedupe_table(spark: SparkSession, path: str) -> DataFrame:
    """The current de-duplicated sessions table."""
    return read_state(spark, path, "ssid", sessions.dedupe_sessions)


def cart_stream(spark: SparkSession, feed: str, out_path: str, checkpoint: str) -> None:
    """Keep, per visit, what tells whether it left a cart behind. A purchase that
    lands late is merged with the visit's carts and so takes it off the list."""
    rows = clean.accepted(clean.parse_log(read_feed(spark, feed), "events"), "events")
    _run([_add_each_batch(rows, events.cart_times, events.merge_cart_times, out_path, "ssid", checkpoint, "carts")])


def abandoned_carts_table(spark: SparkSession, path: str) -> DataFrame:
    """The visits that left a filled cart, as of the last line that landed."""
    times = read_state(spark, path, "ssid", events.merge_cart_times)
    return events.abandoned_carts(events.cart_state_at(times))


def active_visitors_stream(spark: SparkSession, feed: str, out_path: str, checkpoint: str) -> None:
    """Keep the number of visitors active on each site before each minute.

    Each batch stores who came in which minute below ``out_path``/visits, then counts again the
    minutes that it touches, from all batches so far. There is no lateness limit, so an event
    that lands days later still corrects its minutes, and a repeated line changes nothing.
    Nothing is held in memory between batches, and a replayed batch writes the same folders."""
    rows = clean.accepted(clean.parse_log(read_feed(spark, feed), "events"), "events")
    visits = os.path.join(out_path, "visits")

    def write(batch: DataFrame, batch_id: int) -> None:
        session, folder = batch.sparkSession, os.path.join(visits, f"{BATCH}={batch_id}")
        # In time order, so that later batches read only the parts near their own minutes.
        events.visitor_minutes(batch).sortWithinPartitions("begun_s").write.mode("overwrite").parquet(folder)
        new = session.read.parquet(folder)
        first, last = new.agg(F.coalesce(F.min("begun_s"), F.lit(0)), F.coalesce(F.max("begun_s"), F.lit(0))).first()
        touched = events.active_minutes(new).select("site_id", "minute_s").distinct()
        near = F.col("begun_s").between(first - 5 * events.MINUTE, last + 5 * events.MINUTE)
        seen = session.read.parquet(visits).where(near & (F.col(BATCH) <= batch_id))
        active = events.active_minutes(seen).join(touched, ["site_id", "minute_s"], "left_semi")
        counts = events.count_active(active).select(F.struct("site_id", "minute_s").alias("cell"), "visitors")
        write_changes(counts, os.path.join(out_path, "counts"), "cell", batch_id)

    query = rows.writeStream.option("checkpointLocation", checkpoint).queryName("active_visitors").foreachBatch(write)
    _run([query.trigger(availableNow=True).start()])


def active_visitors_table(spark: SparkSession, path: str) -> DataFrame:
    """Active visitors per site and minute, as of the last line that landed."""
    return read_state(spark, os.path.join(path, "counts"), "cell").select("cell.*", "visitors")


def ingest_monitor_stream(spark: SparkSession, feeds: dict[str, str], out_path: str, checkpoint: str) -> None:
    """Per (log, arrival hour): lines received, accepted and rejected."""
    parts = []
    for log in LOG_NAMES:
        parsed = clean.parse_log(read_feed(spark, feeds[log]), log)
        parts.append(
            parsed.select(
                F.struct(F.lit(log).alias("log"), F.window("received_at", "1 hour").start.alias("hour_start")).alias("cell"),
                F.col("reason").isNull().alias("ok"),
            )
        )
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    _run([_add_each_batch(union, _line_counts, _merge_line_counts, out_path, "cell", checkpoint, "ingest_monitor")])


def _line_counts(lines: DataFrame) -> DataFrame:
    """Per log and arrival hour (``cell``): lines received, accepted and rejected."""
    return lines.groupBy("cell").agg(
        F.count("*").alias("lines"),
        F.count_if("ok").alias("accepted"),
        F.count_if(~F.col("ok")).alias("rejected"),
    )


def _merge_line_counts(parts: DataFrame) -> DataFrame:
    """``_line_counts`` of all lines, from those of parts of them."""
    return parts.groupBy("cell").agg(*(F.sum(c).alias(c) for c in ("lines", "accepted", "rejected")))


def ingest_monitor_table(spark: SparkSession, path: str) -> DataFrame:
    """Lines received, accepted and rejected per log and arrival hour, as of the last line that landed."""
    return read_state(spark, path, "cell", _merge_line_counts).select(
        "cell.log",
        hour_label(F.unix_seconds("cell.hour_start")).alias("arrival_hour"),
        "lines",
        "accepted",
        "rejected",
    ).orderBy("log", "arrival_hour")


def late_orders_stream(
    spark: SparkSession, feed: str, out_path: str, checkpoint: str, allowed_s: int = 86400
) -> None:
    """Append each clean order that landed more than ``allowed_s`` after its
    session's start hour closed to a side table, once."""
    rows = clean.accepted(
        clean.parse_log(read_feed(spark, feed), "orders"), "orders", ("received_at",)
    )
    hour_end = F.floor(F.col("start_s") / 3600) * 3600 + 3600
    lateness = F.unix_seconds("received_at") - hour_end
    late = rows.select(
        "line_id", "ssid", "start_hour", "received_at", lateness.cast("bigint").alias("lateness_s")
    ).filter(F.col("lateness_s") > allowed_s)
    _run([_append(late, out_path, checkpoint, "late_orders")])


def late_orders_table(spark: SparkSession, path: str, final_sessions: DataFrame) -> DataFrame:
    """The late orders with whether their session exists in the final table."""
    known = final_sessions.select("ssid").distinct().withColumn("has_session", F.lit(True))
    return spark.read.parquet(path).join(known, "ssid", "left").select(
        "line_id",
        "ssid",
        "start_hour",
        "received_at",
        "lateness_s",
        F.coalesce("has_session", F.lit(False)).alias("has_session"),
    )


# ---------------------------------------------------------------- report

# Per log: what the report needs of each session, from its lines and from parts of it.
REPORT_STATES = {
    "sessions": (sessions.dedupe_sessions, sessions.dedupe_sessions),
    "features": (sessions.first_ads, sessions.merge_first_ads),
    "orders": (sessions.orders_per_session, sessions.merge_orders),
}


def report_state_stream(spark: SparkSession, feeds: dict[str, str], state_dir: str, checkpoint_dir: str) -> None:
    """Keep the hourly report current from three streams.

    No lateness cut-off applies: each batch stores one row per ssid in its lines
    (kept session row; first ad and feature count; order count and exact
    revenue), and a session's rows are merged, so an order landing days late
    still updates its session. After each run the report is made anew from these states, not from
    the lines, and replaces the stored one in one step."""
    rows = {
        log: clean.accepted(clean.parse_log(read_feed(spark, feeds[log]), log), log)
        for log in LOG_NAMES
    }
    _run(
        [
            _add_each_batch(
                rows[log], *steps, os.path.join(state_dir, log), "ssid", os.path.join(checkpoint_dir, log), f"report_{log}"
            )
            for log, steps in REPORT_STATES.items()
        ]
    )
    new = table_set.NewVersion(spark, os.path.join(state_dir, "report"))
    _report_of(spark, state_dir).write.mode("overwrite").parquet(new.path("report"))
    new.commit()


def report_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """The stored hourly conversion report."""
    folder = table_set.current(spark, os.path.join(state_dir, "report"))
    return spark.read.parquet(os.path.join(folder, "report")).orderBy(*REPORT_KEYS)


def _report_of(spark: SparkSession, state_dir: str) -> DataFrame:
    """The hourly conversion report from the per-session states."""
    kept, ads, totals = (
        read_state(spark, os.path.join(state_dir, log), "ssid", merge) for log, (_, merge) in REPORT_STATES.items()
    )
    revenue = F.coalesce("revenue_cents", F.lit(0).cast("decimal(38,2)"))
    facts = kept.join(ads, "ssid", "left").join(totals, "ssid", "left").select(
        *REPORT_KEYS[:3],
        F.coalesce("first.ad", F.lit(-3)).alias("ad"),
        "browser",
        F.coalesce("transactions", F.lit(0)).cast("bigint").alias("transactions"),
        revenue.alias("revenue_cents"),
        (revenue > 0).alias("converted"),
    )
    return reports.conversion_report(facts)


def hourly_sessions_stream(
    spark: SparkSession, feed: str, out_path: str, checkpoint: str, delay: str = "6 hours"
) -> None:
    """Hourly session starts with a lateness watermark on the start time.

    Session lines are counted once per ssid per start hour; an hour is
    finalised and appended once the watermark (latest start minus
    ``delay``) has passed its end, and lines that start before the watermark
    of the earlier batches are dropped.

    Each batch stores its sessions below ``out_path``/starts, and an hour is counted from
    there when it is final. Nothing is held in memory between batches, and a replayed batch
    writes the same folders."""
    rows = clean.accepted(clean.parse_log(read_feed(spark, feed), "sessions"), "sessions", only=("ssid", "site_id", "start_s"))
    starts, latest, hours = (os.path.join(out_path, part) for part in ("starts", "latest", "hours"))
    epoch = "TIMESTAMP_NTZ'1970-01-01'"
    delay_s = spark.sql(f"SELECT timestampdiff(SECOND, {epoch}, {epoch} + INTERVAL '{delay}')").first()[0]

    def watermark(session: SparkSession, upto: int) -> int:
        """The watermark after batch ``upto``; 0 before the first."""
        if upto < 0:
            return 0
        seen = session.read.parquet(latest).where(F.col(BATCH) <= upto).agg(F.max("start_s")).first()[0]
        return max((seen or 0) - delay_s, 0)

    def write(batch: DataFrame, batch_id: int) -> None:
        session, part = batch.sparkSession, f"{BATCH}={batch_id}"
        before = watermark(session, batch_id - 1)
        on_time = batch.where(F.col("start_s") > before).distinct()
        # In time order, so that later batches read only the parts near the hours they finalise.
        on_time.sortWithinPartitions("start_s").write.mode("overwrite").parquet(os.path.join(starts, part))
        new = session.read.parquet(os.path.join(starts, part))
        new.agg(F.max("start_s").alias("start_s")).write.mode("overwrite").parquet(os.path.join(latest, part))
        after = watermark(session, batch_id)
        final = (F.col("start_s") >= before // 3600 * 3600) & (F.col("start_s") < after // 3600 * 3600)
        ended = session.read.parquet(starts).where(final & (F.col(BATCH) <= batch_id)).drop(BATCH).distinct()
        counts = ended.groupBy(hour_label(F.col("start_s")).alias("start_hour"), "site_id").agg(F.count("*").alias("sessions"))
        counts.write.mode("overwrite").parquet(os.path.join(hours, part))

    query = rows.writeStream.option("checkpointLocation", checkpoint).queryName("hourly_sessions").foreachBatch(write)
    _run([query.trigger(availableNow=True).start()])


def hourly_sessions_table(spark: SparkSession, path: str) -> DataFrame:
    """Sessions per start hour and site, of the hours that are final."""
    return spark.read.parquet(os.path.join(path, "hours")).drop(BATCH).orderBy("start_hour", "site_id")
