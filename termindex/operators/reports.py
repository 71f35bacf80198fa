"""Reports over the corpus and the index: sizes, distributions and audits.

All of them aggregate with map-side partial aggregation and join only on
keys whose groups are bounded by the output (a document, a word, a path).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termindex.functions.numbers import is_number, trimmed, two_decimals_half_even, two_decimals_half_up
from termindex.functions.text import base_name, is_hidden, record_order, words
from termindex.sources import storage


def line_words(corpus: DataFrame) -> DataFrame:
    """The corpus with ``n_words``, the number of words of each line."""
    return corpus.withColumn("n_words", F.size(words(F.col("text"))))


def corpus_profile(corpus: DataFrame, stats: DataFrame) -> DataFrame:
    """One row: documents, lines, tokens, postings, distinct_terms, max_df.

    ``corpus`` is the loaded corpus ``(doc, ...)`` and ``stats`` its word
    statistics. The two one-row aggregates are stacked and summed rather than
    joined.
    """
    per_doc = corpus.groupBy("doc").agg(F.count(F.lit(1)).alias("lines"))
    doc_part = per_doc.agg(
        F.count(F.lit(1)).alias("documents"),
        F.sum("lines").alias("lines"),
    ).select(
        "documents", "lines",
        F.lit(None).cast("long").alias("tokens"),
        F.lit(None).cast("long").alias("postings"),
        F.lit(None).cast("long").alias("distinct_terms"),
        F.lit(None).cast("long").alias("max_df"),
    )
    term_part = stats.agg(
        F.sum("cf").alias("tokens"),
        F.sum("df").alias("postings"),
        F.count(F.lit(1)).alias("distinct_terms"),
        F.max("df").alias("max_df"),
    ).select(
        F.lit(None).cast("long").alias("documents"),
        F.lit(None).cast("long").alias("lines"),
        "tokens", "postings", "distinct_terms", "max_df",
    )
    both = doc_part.unionByName(term_part)
    return both.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
          for c in ["documents", "lines", "tokens", "postings", "distinct_terms", "max_df"]]
    )


def document_lengths(corpus: DataFrame) -> DataFrame:
    """Per document: files merged into it, lines, word occurrences and distinct words.

    The corpus is read once: every line counts once for its file, under no word,
    and once for each of its words.
    """
    each = F.explode(F.concat(F.array(F.lit(None).cast("string")), words(F.col("text")))).alias("term")
    rows = corpus.select("doc", "path", each).withColumn("path", F.when(F.col("term").isNull(), F.col("path")))
    counts = rows.groupBy("doc", "path", "term").count()
    of_words = F.col("term").isNotNull()
    return counts.groupBy("doc").agg(
        F.count("path").alias("files"),
        F.sum(F.when(of_words, 0).otherwise(F.col("count"))).alias("lines"),
        F.sum(F.when(of_words, F.col("count")).otherwise(0)).alias("tokens"),
        F.count("term").alias("distinct_terms"),
    )


def document_token_counts(corpus: DataFrame) -> DataFrame:
    """``(doc, tokens)``: word occurrences per document (0 for wordless documents)."""
    return line_words(corpus).groupBy("doc").agg(F.sum("n_words").cast("long").alias("tokens"))


def top_terms_by_df(stats: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` words in most documents: ``(term, df, cf, rank)``.

    Ties are broken by ``cf`` descending, then the word's bytes ascending. The
    limit is taken per partition first, so only ``k`` rows per task reach
    the final ranking.
    """
    order = [F.col("df").desc(), F.col("cf").desc(), F.col("term").asc()]
    top = stats.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("term", "df", "cf", F.col("rank").cast("int").alias("rank"))


def index_record_sizes(tf: DataFrame) -> DataFrame:
    """Per word: ``(term, df, record_bytes)``, the UTF-8 size of its index record.

    A record lists every posting of its word, so its size grows with the
    corpus; this report finds the records to watch without building them:
    the size is summed from the postings, each ``doc:tf;``, plus the word,
    the two TABs, the comma and the two-decimal mean.
    """
    posting_bytes = F.octet_length(F.col("doc")) + F.length(F.col("tf").cast("string")) + F.lit(2)
    per_term = tf.groupBy("term").agg(
        F.count(F.lit(1)).alias("df"),
        F.sum("tf").alias("cf"),
        F.sum(posting_bytes).alias("posting_bytes"),
    )
    mean_bytes = F.octet_length(two_decimals_half_even(F.col("cf") / F.col("df")))
    return per_term.select(
        "term", "df",
        (F.octet_length("term") + F.lit(3) + mean_bytes + F.col("posting_bytes")).cast("long").alias("record_bytes"),
    )


def df_histogram(stats: DataFrame) -> DataFrame:
    """``(df, terms)``: how many words occur in exactly ``df`` documents."""
    return stats.groupBy("df").agg(F.count(F.lit(1)).alias("terms"))


def document_exclusive_terms(corpus: DataFrame, tf: DataFrame) -> DataFrame:
    """Per document: words found in no other document and their occurrences there.

    A word's only document is found in the same aggregate that counts its
    documents, so no join of postings against statistics is needed.
    """
    per_term = tf.groupBy("term").agg(
        F.count(F.lit(1)).alias("df"), F.min("doc").alias("doc"), F.sum("tf").alias("tf")
    )
    exclusive = per_term.where(F.col("df") == 1).groupBy("doc").agg(
        F.count(F.lit(1)).alias("exclusive_terms"), F.sum("tf").alias("exclusive_tokens")
    )
    docs = corpus.select("doc").distinct()
    return docs.join(exclusive, "doc", "left").select(
        "doc",
        F.coalesce("exclusive_terms", F.lit(0)).cast("long").alias("exclusive_terms"),
        F.coalesce("exclusive_tokens", F.lit(0)).cast("long").alias("exclusive_tokens"),
    )


def rounding_mode_audit(stats: DataFrame) -> DataFrame:
    """Words whose index mean (half-even) and report mean (half-up) differ."""
    both = stats.select(
        "term", "cf", "df",
        two_decimals_half_even(F.col("avg_tf")).alias("index_avg"),
        two_decimals_half_up(F.col("cf"), F.col("df")).alias("report_avg"),
    )
    return both.where(F.col("index_avg") != F.col("report_avg"))


def document_merge_audit(corpus: DataFrame) -> DataFrame:
    """Documents assembled from two or more paths: ``(doc, paths, lines)``."""
    per_path = corpus.groupBy("doc", "path").agg(F.count(F.lit(1)).alias("lines"))
    per_doc = per_path.groupBy("doc").agg(
        F.sort_array(F.collect_list("path")).alias("paths"),
        F.sum("lines").alias("lines"),
        F.count(F.lit(1)).alias("files"),
    )
    return per_doc.where(F.col("files") >= 2).select("doc", "paths", "lines")


def redelivered_lines_audit(lines: DataFrame) -> DataFrame:
    """Per path with re-delivered rows: ``(path, rows, distinct_lines, extra_rows)``."""
    per_line = lines.groupBy("path", "offset").agg(F.count(F.lit(1)).alias("rows"))
    per_path = per_line.groupBy("path").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("distinct_lines")
    )
    return per_path.where(F.col("rows") > F.col("distinct_lines")).select(
        "path", "rows", "distinct_lines", (F.col("rows") - F.col("distinct_lines")).alias("extra_rows")
    )


def idle_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Listed files that feed nothing into the index: ``(path, reason)``.

    ``hidden`` for hidden base names, ``empty`` for visible files with no rows.
    """
    hidden = files.where(is_hidden(base_name(F.col("path"))))
    visible = files.where(~is_hidden(base_name(F.col("path"))))
    landed_paths = lines.select("path").distinct()
    empty = visible.join(landed_paths, "path", "left_anti")
    return hidden.select("path", F.lit("hidden").alias("reason")).unionByName(
        empty.select("path", F.lit("empty").alias("reason"))
    )


def stale_term_cells(current: DataFrame, terms: DataFrame) -> DataFrame:
    """Current ``value:num`` cells whose row key is no corpus word: ``(row_key, value, ts)``."""
    means = current.where((F.col("family") == "value") & (F.col("qualifier") == "num"))
    return means.join(terms.select(F.col("term").alias("row_key")), "row_key", "left_anti").select(
        "row_key", "value", "ts"
    )


def term_table_drift(current: DataFrame, stats: DataFrame) -> DataFrame:
    """Stored two-decimal means against the ones the corpus would upsert now.

    ``(row_key, stored, fresh, changed)`` for every corpus word with a current
    ``value:num`` cell. A stored value that is not a number reads as null.
    """
    means = current.where((F.col("family") == "value") & (F.col("qualifier") == "num"))
    stored = F.when(is_number(F.col("value")), trimmed(F.col("value")).cast("double"))
    fresh = two_decimals_half_even(F.col("avg_tf")).cast("double")
    joined = means.select("row_key", stored.alias("stored")).join(
        stats.select(F.col("term").alias("row_key"), fresh.alias("fresh")), "row_key"
    )
    return joined.select("row_key", "stored", "fresh", (F.col("stored") != F.col("fresh")).alias("changed"))


def stop_list_effect(stop_terms: DataFrame, stats: DataFrame) -> DataFrame:
    """Per named stop list: entries, and the occurrences and distinct words it would drop."""
    entries = stop_terms.select("list_name", "term").distinct()
    sizes = entries.groupBy("list_name").agg(F.count(F.lit(1)).alias("entries"))
    hits = entries.join(stats.select("term", "cf"), "term").groupBy("list_name").agg(
        F.sum("cf").alias("dropped_tokens"), F.count(F.lit(1)).alias("dropped_terms")
    )
    return sizes.join(hits, "list_name", "left").select(
        "list_name",
        "entries",
        F.coalesce("dropped_tokens", F.lit(0)).cast("long").alias("dropped_tokens"),
        F.coalesce("dropped_terms", F.lit(0)).cast("long").alias("dropped_terms"),
    )


def index_term_order(terms: DataFrame, work: str) -> DataFrame:
    """``(term, position)``: 1-based position of each distinct word in record order.

    The words are range-partitioned and sorted on the record key (the word
    followed by '#'); each row's position is its partition's starting offset
    plus its place within the partition. The sorted words are written to
    ``work`` first so both passes over them see the same rows, and only one
    count per partition is ever collected in one place.
    """
    keyed = terms.select("term", record_order(F.col("term")).alias("record_key"))
    ordered = keyed.repartitionByRange("record_key").sortWithinPartitions("record_key")
    numbered = ordered.select(
        "term", "record_key", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("mid")
    )
    staged = storage.stage(numbered, work)
    counts = staged.groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.min("mid").alias("first_mid"))
    offsets = counts.select(
        "part",
        "first_mid",
        (F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))).alias("before"),
    )
    # One row per partition: the size is bounded by the partition count.
    joined = staged.join(F.broadcast(offsets), "part")
    position = F.coalesce(F.col("before"), F.lit(0)) + (F.col("mid") - F.col("first_mid")) + 1
    return joined.select("term", position.cast("long").alias("position"))
