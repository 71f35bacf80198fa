"""Structured Streaming versions of corpus loading and index maintenance.

Landed lines arrive as a stream of Parquet files. Re-delivered copies may
come much later than the first delivery, so de-duplication keeps every
(path, offset) ever seen (no watermark can bound it). Loading the corpus keeps
them in the checkpointed state store. The index keeps no state in the stream:
``foreachBatch`` saves the line keys of each micro-batch and its counts per word
and document as tables beside the checkpoint. From them it tells which lines are
new, and derives the cumulative statistics of the words that the micro-batch
touched, which it merges into a keyed snapshot table.

For large state, run with the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``). Hourly word counts always do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from termindex.functions.text import DOC_SUFFIX_CHARS, base_name, doc_name, words, without_mark
from termindex.functions.time import hours_between, utc_day
from termindex.operators import cells as cell_ops
from termindex.operators.corpus import LINE_KEY, STRETCH, visible_lines
from termindex.operators.index import term_frequency, term_statistics
from termindex.operators.tokens import token_occurrences
from termindex.plans.incremental import merge_counts
from termindex.sources.storage import settings
from termindex.sources.tables import CORPUS_FILES_SCHEMA, CORPUS_LINES_SCHEMA
from termindex.sources.term_table import read_term_table, write_term_table
from termindex.streaming import keyed_table

#: Keeps state on the executors' disks, so that it may outgrow their memory.
#: Counting its rows would need a look-up at every write.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def table_glob(folder: str, name: str) -> str:
    """A path pattern matching exactly the table ``name`` in ``folder``.

    A file stream needs a folder or a pattern; the braces make one that
    matches the single Parquet file or folder of that table.
    """
    return f"{folder.rstrip('/')}/{{{name}.parquet}}"


def landed_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(CORPUS_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def landed_file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(CORPUS_FILES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def kept_lines(lines: DataFrame) -> DataFrame:
    """Visible lines, each (path, offset) once over the whole stream, mark dropped."""
    kept = visible_lines(lines).select(*LINE_KEY, "text", "landed").dropDuplicates(LINE_KEY)
    return kept.select(*LINE_KEY, without_mark(F.col("text"), F.col("offset")).alias("text"), "landed")


def corpus_stream(lines: DataFrame, strip_chars: int = DOC_SUFFIX_CHARS) -> DataFrame:
    """The clean corpus ``(doc, path, offset, text, landed)`` as a stream."""
    kept = kept_lines(lines)
    return kept.select(doc_name(base_name(F.col("path")), strip_chars).alias("doc"), *LINE_KEY, "text", "landed")


def _first_sightings(events: DataFrame) -> DataFrame:
    """Keep each event key (kind, k1, k2) the first time it is seen in the stream."""
    return events.dropDuplicates(["kind", "k1", "k2"])


def new_lines(lines: DataFrame, seen: str, batch_id: int, strip_chars: int = DOC_SUFFIX_CHARS) -> DataFrame:
    """``(doc, text)`` of the visible lines of a micro-batch that no earlier one held, each (path, offset) once.

    The keys of the micro-batch's lines are saved under ``seen``. A repeated
    micro-batch replaces its own and is compared only with those before it.
    """
    visible = visible_lines(lines).select(*LINE_KEY, "text")
    keys = keyed_table.append_batch(visible.select(*LINE_KEY), seen, batch_id)
    earlier = keyed_table.read_batches(keys, seen, before=batch_id)
    if earlier is not None:
        visible = visible.join(earlier, [visible[k].eqNullSafe(earlier[k]) for k in LINE_KEY], "left_anti")
    # Lines of a stretch stay together, so that their words are counted before they are shuffled.
    together = visible.withColumn("stretch", F.floor(F.col("offset") / STRETCH)).repartition("path", "stretch")
    kept = together.dropDuplicates([*LINE_KEY, "stretch"])
    return kept.select(doc_name(base_name(F.col("path")), strip_chars).alias("doc"), without_mark(F.col("text"), F.col("offset")).alias("text"))


def term_stat_updates(lines: DataFrame, counts: str, batch_id: int) -> DataFrame:
    """Cumulative ``(term, cf, df, avg_tf)`` of the words in the new ``(doc, text)`` lines of a micro-batch.

    The micro-batch's counts per word and document are saved under ``counts``
    and added to those of earlier ones. A repeated micro-batch replaces its own.
    """
    fresh = keyed_table.append_batch(term_frequency(token_occurrences(lines)), counts, batch_id)
    saved = keyed_table.read_batches(fresh, counts, before=batch_id)
    if saved is None:
        return term_statistics(fresh)
    touched = saved.join(fresh.select("term").distinct(), "term", "left_semi")
    return term_statistics(merge_counts(touched, fresh))


def _start(df: DataFrame, checkpoint: str, mode: str, available_now: bool, sink,
           state_partitions: int | None = None, state_store: dict[str, str] | None = None) -> StreamingQuery:
    """Start a stream. ``state_partitions`` sets how many partitions its state
    is split into when the stream is first started; a restart keeps the count
    and the kind of state store recorded in the checkpoint."""
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    partitions = {"spark.sql.shuffle.partitions": str(state_partitions)} if state_partitions else {}
    with settings(df.sparkSession, (state_store or {}) | partitions):
        return sink(writer)


def start_corpus_load(lines: DataFrame, corpus_path: str, checkpoint: str, available_now: bool = True,
    state_partitions: int | None = None,
    strip_chars: int = DOC_SUFFIX_CHARS,
) -> StreamingQuery:
    """Append each newly landed line, once, to the corpus table at ``corpus_path``.

    The file sink commits each micro-batch atomically through its metadata
    log, and the checkpoint records source progress and the de-duplication
    state, so a restart neither loses nor repeats lines.
    """
    corpus = corpus_stream(lines, strip_chars)
    return _start(corpus, checkpoint, "append", available_now,
                  lambda w: w.format("parquet").start(corpus_path), state_partitions=state_partitions)


def _start_statistics(lines: DataFrame, checkpoint: str, available_now: bool, strip_chars: int, merge) -> StreamingQuery:
    """Call ``merge(statistics, batch_id)`` with the cumulative statistics of the words each micro-batch touched."""

    def update(batch: DataFrame, batch_id: int) -> None:
        # Streams switch this off for the sake of their state; here there is none, and tasks may follow the size of the data.
        with settings(batch.sparkSession, {"spark.sql.adaptive.enabled": "true"}):
            fresh = new_lines(batch, f"{checkpoint}/lines", batch_id, strip_chars)
            merge(term_stat_updates(fresh, f"{checkpoint}/counts", batch_id), batch_id)

    return _start(lines, checkpoint, "append", available_now, lambda w: w.foreachBatch(update).start())


def start_index(lines: DataFrame, stats_root: str, checkpoint: str, available_now: bool = True,
    strip_chars: int = DOC_SUFFIX_CHARS,
) -> StreamingQuery:
    """Keep ``(term, cf, df, avg_tf)`` up to date in the keyed table at ``stats_root``."""

    def merge(updates: DataFrame, batch_id: int) -> None:
        keyed_table.merge_batch(updates, stats_root, ["term"], batch_id)

    return _start_statistics(lines, checkpoint, available_now, strip_chars, merge)


def start_term_table_upsert(lines: DataFrame, table: str, checkpoint: str, available_now: bool = True,
    strip_chars: int = DOC_SUFFIX_CHARS,
) -> StreamingQuery:
    """Upsert each touched word's two-decimal mean, from cumulative counts, into the term table.

    Every micro-batch writes a complete new snapshot of the table; replaying a
    batch writes the same cells again, so nothing is counted twice.
    """

    def upsert(updates: DataFrame, batch_id: int) -> None:
        write_term_table(cell_ops.upsert_means(read_term_table(updates.sparkSession, table), updates), table)

    return _start_statistics(lines, checkpoint, available_now, strip_chars, upsert)


def daily_volume_updates(lines: DataFrame) -> DataFrame:
    """Cumulative ``(day, files, lines, tokens)`` of the landing days each micro-batch touched.

    Each landed row gives an ``L`` event (key path, offset; it carries the
    line's word count) and an ``F`` event (key day, path). One streaming
    de-duplication keeps the first of each, so a line counts once and a file
    once per day.
    """
    visible = visible_lines(lines)
    day = utc_day(F.col("landed"))
    n_words = F.size(words(without_mark(F.col("text"), F.col("offset"))))
    events = visible.select(
        F.explode(F.array(
            F.struct(F.lit("L").alias("kind"), F.col("path").alias("k1"), F.col("offset").cast("string").alias("k2"),
                     day.alias("day"), n_words.alias("n_words")),
            F.struct(F.lit("F").alias("kind"), day.cast("string").alias("k1"), F.col("path").alias("k2"),
                     day.alias("day"), F.lit(0).alias("n_words")),
        )).alias("e")
    ).select("e.*")
    fresh = _first_sightings(events)
    is_line = F.col("kind") == "L"
    return fresh.groupBy("day").agg(
        F.sum(F.when(is_line, 0).otherwise(1)).cast("long").alias("files"),
        F.sum(F.when(is_line, 1).otherwise(0)).cast("long").alias("lines"),
        F.sum("n_words").cast("long").alias("tokens"),
    )


def start_daily_landing_volume(lines: DataFrame, root: str, checkpoint: str, available_now: bool = True,
    state_partitions: int | None = None) -> StreamingQuery:
    """Keep per-day landed files, lines and words in the keyed table at ``root``.

    A late line updates the day it landed on, never a new one.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        keyed_table.merge_batch(batch, root, ["day"], batch_id)

    return _start(daily_volume_updates(lines), checkpoint, "update", available_now,
                  lambda w: w.foreachBatch(merge).start(), state_partitions=state_partitions)


def first_day_updates(lines: DataFrame) -> DataFrame:
    """Cumulative ``(term, first_day)`` of the words each micro-batch touched."""
    kept = kept_lines(lines)
    tokens = kept.select(utc_day(F.col("landed")).alias("day"), F.explode(words(F.col("text"))).alias("term"))
    return tokens.groupBy("term").agg(F.min("day").alias("first_day"))


def start_first_days(lines: DataFrame, root: str, checkpoint: str, available_now: bool = True,
    state_partitions: int | None = None) -> StreamingQuery:
    """Keep each word's first landing day in the keyed table at ``root``.

    A late line can move a word to an earlier day; the per-word minimum is
    kept in the checkpointed state.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        keyed_table.merge_batch(batch, root, ["term"], batch_id)

    return _start(first_day_updates(lines), checkpoint, "update", available_now,
                  lambda w: w.foreachBatch(merge).start(), state_partitions=state_partitions)


def late_arrivals(files: DataFrame, threshold_hours: float = 24.0) -> DataFrame:
    """Listed files that landed more than ``threshold_hours`` after their last modification."""
    lag = hours_between(F.col("landed"), F.col("modified"))
    return files.where(F.col("landed").isNotNull() & (lag > F.lit(threshold_hours))).select(
        "path", "modified", "landed", lag.alias("lag_hours")
    )


def start_late_file_arrivals(files: DataFrame, out: str, checkpoint: str, available_now: bool = True,
    state_partitions: int | None = None) -> StreamingQuery:
    return _start(late_arrivals(files), checkpoint, "append", available_now,
                  lambda w: w.format("parquet").start(out), state_partitions=state_partitions)


def hourly_term_counts(lines: DataFrame, watermark: str = "1 hour") -> DataFrame:
    """Per landing hour and word, the occurrences in lines that arrived in time.

    Each hour closes once the watermark (the latest ``landed`` seen minus
    ``watermark``) passes its end; lines that arrive later are dropped.
    Copies of a line arriving within the watermark count once.
    """
    visible = visible_lines(lines).withWatermark("landed", watermark)
    kept = visible.dropDuplicatesWithinWatermark(LINE_KEY)
    tokens = kept.select("landed", F.explode(words(without_mark(F.col("text"), F.col("offset")))).alias("term"))
    counts = tokens.groupBy(F.window("landed", "1 hour").alias("hour"), "term").agg(
        F.count(F.lit(1)).alias("occurrences")
    )
    return counts.select(F.col("hour.start").alias("hour"), "term", "occurrences")


def start_hourly_term_counts(lines: DataFrame, out: str, checkpoint: str, available_now: bool = True,
    state_partitions: int | None = None) -> StreamingQuery:
    return _start(hourly_term_counts(lines), checkpoint, "append", available_now,
                  lambda w: w.format("parquet").start(out), state_partitions=state_partitions, state_store=STATE_ON_DISK)
