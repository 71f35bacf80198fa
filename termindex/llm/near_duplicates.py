"""Near-duplicate documents by MinHash with sequential Bayesian verification.

1. A document is the set of its distinct runs of five words. Documents with
   equal sets collapse to one before anything is compared.
2. Banded MinHash signatures propose candidates: BANDS bands of ROWS minima
   miss a pair of similarity 0.85 with a chance below one in a million.
3. Signatures are compared in batches. After each batch a pair is dropped when
   the posterior probability that it reaches the threshold, given the matches
   so far and a uniform prior, is below MISS.
4. Every survivor is decided by the exact similarity of its full sets.

Members of a band bucket are compared with the bucket's lowest and highest
document first. Only buckets that this leaves in several components are
compared further, and only across components. They are dealt out in chunks of
CHUNK members, each task compares two chunks, and only links come out, never
candidate pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termindex.llm.components import connected_components
from termindex.llm.tables import without
from termindex.llm.words import LOWER, Words, mix, sliced_words
from termindex.sources.storage import new_run_dir, stage

BANDS, ROWS = 32, 6
#: Signature positions compared before each pruning decision.
BATCH = 32
MISS = 1e-6
#: Members of a bucket that a task compares with as many others.
CHUNK = 512

_HASHES = BANDS * ROWS
_SEEDS = mix(np.arange(1, 2 * _HASHES + 1, dtype=np.uint64)).astype(np.uint32).reshape(2, _HASHES)
_SEEDS[0] |= 1

_SKETCH = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, signature binary"


def shingle_sets(words: Words, size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of every text; a shorter text is one shingle."""
    firsts, hashes = words.runs(size)
    cuts = np.searchsorted(firsts, words.bounds)
    counts, whole = np.diff(words.bounds), words.whole()
    return [
        np.unique(hashes[cuts[i] : cuts[i + 1]]) if counts[i] >= size else whole[i : i + min(counts[i], 1)]
        for i in range(len(counts))
    ]


def _sketches(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Band keys, one-byte signatures and two set fingerprints of non-empty sets."""
    joined, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    short = (joined >> np.uint64(32)).astype(np.uint32)
    least = np.empty((len(sets), _HASHES), np.uint32)
    work = np.empty_like(short)
    for k in range(_HASHES):
        np.multiply(short, _SEEDS[0, k], out=work)
        np.add(work, _SEEDS[1, k], out=work)
        least[:, k] = np.minimum.reduceat(work, starts)
    keys = np.repeat(np.arange(1, BANDS + 1, dtype=np.uint64)[None], len(sets), 0)
    for k in range(ROWS):
        keys = mix(keys + least[:, k::ROWS])
    signature = ((least * np.uint32(0x9E3779B1)) >> np.uint32(24)).astype(np.uint8)
    prints = np.stack([np.add.reduceat(mix(joined + np.uint64(k)), starts) for k in (1, 2)], 1)
    return keys.view(np.int64), signature, prints.view(np.int64)


def _sketch_documents(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, words in sliced_words(batch.column(1), LOWER):
                sets = shingle_sets(words, size)
                sizes = np.array([len(s) for s in sets])
                full = np.flatnonzero(sizes)
                if not len(full):
                    continue
                keys, signature, prints = _sketches([sets[i] for i in full])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, last - first).take(pa.array(full)),
                        pa.array(sizes[full], pa.int64()),
                        pa.array(prints[:, 0]),
                        pa.array(prints[:, 1]),
                        pa.ListArray.from_arrays(np.arange(len(full) + 1, dtype=np.int32) * BANDS, pa.array(keys.ravel())),
                        pa.array([row.tobytes() for row in signature], pa.binary()),
                    ],
                    ["doc_id", "n_shingles", "set_a", "set_b", "bands", "signature"],
                )

    return run


def least_matches(compared: int, threshold: float, miss: float) -> int:
    """Fewest matches of ``compared`` with which the threshold is still likelier than ``miss``."""
    chance = 0.0
    for matches in range(compared + 1):
        chance += comb(compared + 1, matches) * threshold**matches * (1 - threshold) ** (compared + 1 - matches)
        if chance >= miss:
            return matches
    return compared


def _signatures(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, _HASHES)


class _Rule:
    """Decides whether two documents are linked."""

    def __init__(self, percent: int, size: int) -> None:
        self.percent, self.size = percent, size
        self.needed = [(end, least_matches(end, percent / 100, MISS)) for end in range(BATCH, _HASHES + 1, BATCH)]

    def survivors(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rows whose signatures in ``left`` and ``right`` may belong to linked documents, most alike first."""
        alive, matches = np.arange(len(right)), 0
        for end, least in self.needed:
            matches = matches + (left[alive, end - BATCH : end] == right[alive, end - BATCH : end]).sum(1)
            alive, matches = alive[matches >= least], matches[matches >= least]
        return alive[np.argsort(-matches, kind="stable")]

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        return [s for _, _, words in sliced_words(texts, LOWER) for s in shingle_sets(words, self.size)]

    def linked(self, a: np.ndarray, b: np.ndarray) -> bool:
        if 100 * min(len(a), len(b)) < self.percent * max(len(a), len(b)):
            return False
        both = np.intersect1d(a, b, assume_unique=True).size
        return 100 * both >= self.percent * (len(a) + len(b) - both)


def _prune_pairs(rule: _Rule):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = rule.survivors(_signatures(batch["signature_a"]), _signatures(batch["signature_b"]))
            yield batch.select(["a", "b"]).take(pa.array(rows))

    return run


def _verify_pairs(rule: _Rule):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            texts = pa.chunked_array([rows["text_a"], rows["text_b"]]).combine_chunks().dictionary_encode()
            codes, sets = texts.indices.to_numpy(), rule.sets(texts.dictionary)
            linked = [rule.linked(sets[a], sets[b]) for a, b in zip(codes[: rows.num_rows], codes[rows.num_rows :])]
            yield rows.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return run


def _with_both(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """Add the columns of ``rows`` for both documents of each pair, named after their side."""
    for side in ("a", "b"):
        own = rows.select(*(F.col(c).alias(f"{c}_{side}") for c in rows.columns))
        pairs = pairs.join(own, F.col(side) == F.col(f"doc_id_{side}")).drop(f"doc_id_{side}")
    return pairs


def _groups(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.Table]:
    """Runs of rows that agree in ``names``, from rows sorted by them."""
    held, last = [], None
    for batch in batches:
        keys = list(zip(*(batch[n].to_pylist() for n in names)))
        cuts = [0, *(k for k in range(1, len(keys)) if keys[k] != keys[k - 1]), len(keys)]
        for low, high in zip(cuts, cuts[1:]):
            if low < high:
                if held and keys[low] != last:
                    yield pa.Table.from_batches(held)
                    held = []
                held.append(batch.slice(low, high - low))
                last = keys[low]
    if held:
        yield pa.Table.from_batches(held)


def _group_links(group: pa.Table, rule: _Rule) -> Iterator[tuple[int, int]]:
    """Links that join the components of one or two chunks of a bucket."""
    ids, chunk, part = (group[n].to_numpy() for n in ("doc_id", "chunk", "component"))
    part, signatures = part.copy(), _signatures(group["signature"])
    bands = group["bands"].combine_chunks().flatten().to_numpy().reshape(-1, BANDS)
    band = int((bands[0] == group["key"][0].as_py()).argmax())
    across = chunk.min() < chunk.max()
    sets: dict[int, np.ndarray] = {}
    for u in range(len(ids)):
        others = u + 1 + np.flatnonzero((part[u + 1 :] != part[u]) & ((chunk[u + 1 :] != chunk[u]) | (not across)))
        if not len(others):
            continue
        others = others[rule.survivors(np.broadcast_to(signatures[u], (len(others), _HASHES)), signatures[others])]
        # Two documents that share several buckets are compared in the first.
        others = others[~(bands[others, :band] == bands[u, :band]).any(1)]
        for v in others:
            if part[v] != part[u]:
                for k in (u, int(v)):
                    if k not in sets:
                        sets[k] = rule.sets(group["text"].slice(k, 1).combine_chunks())[0]
                if rule.linked(sets[u], sets[int(v)]):
                    yield int(ids[u]), int(ids[v])
                    part[part == part[v]] = part[u]


def _verify_buckets(rule: _Rule):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, ["key", "low_chunk", "high_chunk"]):
            links = np.array(list(_group_links(group, rule)), np.int64).reshape(-1, 2)
            yield pa.record_batch([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])

    return run


def near_duplicates(docs: DataFrame, percent: int = 80, shingle_words: int = 5) -> DataFrame:
    """Link documents whose word-shingle sets have a similarity of ``percent`` or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per input row: ``doc_id``, ``n_shingles`` (size of its set),
    ``component_id`` (smallest doc_id reachable over links, itself included)
    and ``kept`` (whether that is the document itself). A null or wordless text
    has an empty set and no links. Rows without a doc_id link to nothing and
    are kept. Rows that share a doc_id count as one document in links.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "near-duplicates")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = stage(docs.mapInArrow(_sketch_documents(shingle_words), _SKETCH), f"{folder}/sketches")
    known = sketches.where("doc_id is not null")

    same = known.groupBy("n_shingles", "set_a", "set_b").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    same = stage(same.where("copies > 1"), f"{folder}/same")
    copies = known.select("doc_id", "n_shingles", "set_a", "set_b").join(same, ["n_shingles", "set_a", "set_b"])
    copies = stage(copies.where("doc_id > first_id").select("doc_id", "first_id"), f"{folder}/copies")

    keyed = known.join(copies, "doc_id", "left_anti").select("doc_id", F.explode("bands").alias("key"))
    buckets = keyed.groupBy("key").agg(F.count("*").alias("size"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    buckets = stage(buckets.where("low < high"), f"{folder}/buckets")
    members = stage(keyed.join(buckets.where("size > 2"), "key"), f"{folder}/members")

    pairs = buckets.select("low", "high")
    for end in ("low", "high"):
        pairs = pairs.union(members.where("doc_id > low and doc_id < high").select(F.least("doc_id", end), F.greatest("doc_id", end)))
    pairs = stage(pairs.toDF("a", "b").distinct(), f"{folder}/pairs")

    involved = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    involved = known.select("doc_id", "n_shingles", "signature", "bands").join(involved, "doc_id")
    involved = stage(involved.join(docs, "doc_id"), f"{folder}/involved")

    rule = _Rule(percent, shingle_words)
    sketched = _with_both(pairs, involved.select("doc_id", "n_shingles", "signature"))
    sketched = sketched.where(f"100 * least(n_shingles_a, n_shingles_b) >= {percent} * greatest(n_shingles_a, n_shingles_b)")
    # Only pairs that are left after this get their texts.
    alike = sketched.select("a", "b", "signature_a", "signature_b").mapInArrow(_prune_pairs(rule), "a long, b long")
    alike = stage(alike.distinct(), f"{folder}/alike")
    links = stage(_with_both(alike, involved.select("doc_id", "text")).mapInArrow(_verify_pairs(rule), "a long, b long"), f"{folder}/links")
    reached = connected_components(links)

    parts = (
        members.where("size > 3")
        .join(reached, F.col("doc_id") == F.col("node"), "left")
        .select("key", "size", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    )
    mixed = parts.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
    # Written first, so that the join has no aggregate in it and Spark can split a large bucket.
    mixed = stage(mixed.select("key"), f"{folder}/mixed")
    if not mixed.isEmpty():
        parts = parts.join(mixed, "key")
        chunks = F.ceil(F.col("size") / CHUNK)
        parts = parts.withColumn("chunk", F.pmod(F.xxhash64("doc_id"), chunks))
        parts = parts.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), chunks - 1)))
        parts = parts.withColumns({"low_chunk": F.least("chunk", "other"), "high_chunk": F.greatest("chunk", "other")})
        parts = parts.join(involved.select("doc_id", "signature", "bands", "text"), "doc_id")
        order = ["key", "low_chunk", "high_chunk"]
        parts = parts.select(*order, "chunk", "doc_id", "component", "signature", "bands", "text").repartition(*order).sortWithinPartitions(*order)
        more = stage(parts.mapInArrow(_verify_buckets(rule), "a long, b long"), f"{folder}/more-links")
        if not more.isEmpty():
            reached = connected_components(links.union(more))

    sets = known.select("doc_id", "n_shingles").groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"))
    return (
        docs.select("doc_id")
        .join(sets, "doc_id", "left")
        .join(copies.groupBy("doc_id").agg(F.min("first_id").alias("first_id")), "doc_id", "left")
        .join(reached, F.coalesce("first_id", "doc_id") == F.col("node"), "left")
        .select(
            "doc_id",
            F.coalesce("n_shingles", F.lit(0)).cast("long").alias("n_shingles"),
            F.coalesce("component", "first_id", "doc_id").alias("component_id"),
        )
        .withColumn("kept", F.col("component_id").eqNullSafe(F.col("doc_id")))
    )


def keep_one_of_each(docs: DataFrame, percent: int = 80) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, without near duplicates of a smaller doc_id."""
    return without(docs, near_duplicates(docs, percent).where("not kept").select("doc_id"))
