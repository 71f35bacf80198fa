"""Encoding and decoding with SentencePiece BPE models, by vectorised merge rounds.

A text is a row of characters that are merged pair by pair: always the pair
whose piece has the best score, the leftmost of equals. Words do not influence
each other, so all new words of many texts are merged together in flat arrays:

1. every round finds the best pair of each word and merges it; where no longer
   piece around it could be better, all its occurrences in the word at once;
2. words without a pair left are taken out;
3. this goes on until no word is left.

A word begins where a blank follows another character, and is cut further
where two characters never stand side by side in a piece. The ids of short
words are remembered. A word of over LONG characters takes one merge at a time
from a queue, because rounds over it would take quadratic time.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters merged together; longest word that is merged in rounds.
SLICE, LONG = 1 << 19, 1000
#: Words whose ids each Python worker remembers, and their greatest length.
KNOWN_WORDS, KNOWN_LENGTH = 400_000, 64
BLANK = "▁"
NONE = np.iinfo(np.int64).max

codecs.register_error("each byte", lambda e: ("�" * (e.end - e.start), e.end))


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``wanted`` in the sorted ``keys``, and whether they are there."""
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return place, keys[place] == wanted


class Pieces:
    """The pieces of a model file, and all ways to merge two into a third."""

    def __init__(self, model: bytes) -> None:
        from sentencepiece import sentencepiece_model_pb2 as proto

        parsed = proto.ModelProto.FromString(model)
        kinds, norm = proto.ModelProto.SentencePiece, parsed.normalizer_spec
        plain = norm.add_dummy_prefix and norm.escape_whitespaces and not norm.remove_extra_whitespaces and not norm.precompiled_charsmap
        if parsed.trainer_spec.model_type != proto.TrainerSpec.BPE or not parsed.trainer_spec.byte_fallback or not plain:
            raise ValueError("only BPE models with byte fallback and without normalisation are supported")
        self.texts = [b"" if p.type == kinds.CONTROL else p.piece.replace(BLANK, " ").encode() for p in parsed.pieces]
        unknown = parsed.trainer_spec.unk_surface.encode()
        bytes_at, ids, scores = [0] * 256, {}, {}
        for k, piece in enumerate(parsed.pieces):
            if piece.type == kinds.BYTE:
                value = int(piece.piece[1:-1], 16)
                bytes_at[value], self.texts[k] = k, bytes([value])
            elif piece.type == kinds.UNKNOWN:
                self.texts[k] = unknown
            elif piece.type == kinds.NORMAL:
                ids[piece.piece], scores[piece.piece] = k, piece.score
            elif piece.type != kinds.CONTROL:
                raise ValueError(f"piece {piece.piece!r} is of a kind that is not supported")
        if any(c not in ids or BLANK in p[1:].lstrip(BLANK) for p in ids for c in p):
            raise ValueError("a piece has a character that is no piece, or a blank behind other characters")
        self.blank_first = {k for p, k in ids.items() if p[0] == BLANK}
        self.bytes_at = np.array(bytes_at)
        self.size = len(parsed.pieces)
        levels, level, times = np.unique([-s for s in scores.values()], return_inverse=True, return_counts=True)
        rank = dict(zip(scores, level.tolist()))
        #: Whether all occurrences of a word's best pair can be merged at once: no piece that begins or ends with the result is better.
        self.together = times == 1
        merges, neighbours = [], set()
        for piece, own in rank.items():
            neighbours |= {(ord(a), ord(b)) for a, b in zip(piece, piece[1:])}
            for k in range(1, len(piece)):
                left, right = piece[:k], piece[k:]
                if left in ids and right in ids:
                    merges.append((ids[left] * self.size + ids[right], own, ids[piece]))
                for part in (left, right):
                    if rank.get(part, -1) >= own:
                        self.together[rank[part]] = False
        self.keys, self.ranks, self.merged = np.array(sorted(merges), np.int64).T.copy()
        self.neighbours = np.array(sorted((a << 21) + b for a, b in neighbours))
        self.letters, self.letter_ids = np.array(sorted((ord(p), k) for p, k in ids.items() if len(p) == 1)).T.copy()

    def pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and id of the piece that each pair makes; NONE if it makes none."""
        place, known = _find(self.keys, left * self.size + right)
        return np.where(known, self.ranks[place], NONE), self.merged[place]

    def _merge_rounds(self, symbols: np.ndarray, opens: np.ndarray) -> np.ndarray:
        """Merge all words at the same time. ``opens`` marks their first symbols; -1 is left of a merged one."""
        found, place = symbols.copy(), np.arange(len(symbols))
        rank, merged = np.full(len(symbols), NONE), np.zeros_like(symbols)
        inner = np.flatnonzero(~opens[1:])
        rank[inner], merged[inner] = self.pairs(symbols[inner], symbols[inner + 1])
        while len(symbols):
            heads = np.flatnonzero(opens)
            best = np.repeat(np.minimum.reduceat(rank, heads), np.diff(np.append(heads, len(symbols))))
            live = best < NONE
            if not live.all():
                symbols, opens, place, rank, merged, best = (x[live] for x in (symbols, opens, place, rank, merged, best))
                if not len(symbols):
                    break
            at = np.flatnonzero(rank == best)
            word = np.cumsum(opens)[at]
            first = np.append(True, word[1:] != word[:-1])
            # Of pairs that overlap, as in "aaaa", every second one counts.
            run = np.maximum.accumulate(np.where(np.append(True, np.diff(at) > 1), np.arange(len(at)), 0))
            at = at[first | (self.together[rank[at]] & ((np.arange(len(at)) - run) % 2 == 0))]
            symbols[at] = merged[at]
            found[place[at]], found[place[at + 1]] = merged[at], -1
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            symbols, opens, place, rank, merged = (x[keep] for x in (symbols, opens, place, rank, merged))
            at -= np.arange(len(at))
            changed = np.concatenate([at, at[~opens[at]] - 1])
            rank[changed] = NONE
            changed = changed[changed + 1 < len(symbols)]
            changed = changed[~opens[changed + 1]]
            rank[changed], merged[changed] = self.pairs(symbols[changed], symbols[changed + 1])
        return found

    def _merge_queue(self, symbols: np.ndarray) -> np.ndarray:
        """Merge one long word, best pair first, with a queue of its pairs."""
        found = symbols.tolist()
        after, before = list(range(1, len(found) + 1)), list(range(-1, len(found) - 1))
        table = dict(zip(self.keys.tolist(), zip(self.ranks.tolist(), self.merged.tolist())))
        queue = []

        def propose(left: int) -> None:
            if left >= 0 and after[left] < len(found):
                pair = found[left] * self.size + found[after[left]]
                if pair in table:
                    heappush(queue, (table[pair][0], left, pair))

        for k in range(len(found)):
            propose(k)
        heapify(queue)
        while queue:
            _, left, pair = heappop(queue)
            right = after[left]
            if found[left] < 0 or right >= len(found) or found[left] * self.size + found[right] != pair:
                continue
            found[left], found[right] = table[pair][1], -1
            after[left] = after[right]
            if after[right] < len(found):
                before[after[right]] = left
            propose(before[left])
            propose(left)
        return np.array(found)

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word, as 32-bit integers. Blanks in the words are spaces."""
        codes = np.frombuffer("".join(words).replace(" ", BLANK).encode("utf-32-le"), np.uint32).astype(np.int64)
        sizes = np.array([len(w) for w in words])
        opens = np.zeros(len(codes), bool)
        opens[np.cumsum(sizes) - sizes] = True
        word = np.cumsum(opens) - 1
        opens[1:] |= ~_find(self.neighbours, (codes[:-1] << 21) + codes[1:])[1]
        place, known = _find(self.letters, codes)
        symbols = self.letter_ids[place]
        if not known.all():
            # A character without a piece is written as its bytes.
            spelt = np.where(known, 1, 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF))
            raw = codes[~known].astype("<u4").tobytes().decode("utf-32-le").encode()
            symbols, word, opens, known = (np.repeat(x, spelt) for x in (symbols, word, opens, known))
            symbols[~known] = self.bytes_at[np.frombuffer(raw, np.uint8)]
            opens |= ~known
        heads = np.flatnonzero(opens)
        lengths = np.diff(np.append(heads, len(symbols)))
        long = np.repeat(lengths > LONG, lengths)
        found = np.empty_like(symbols)
        found[~long] = self._merge_rounds(symbols[~long], opens[~long])
        for head, length in zip(heads[lengths > LONG], lengths[lengths > LONG]):
            found[head : head + length] = self._merge_queue(symbols[head : head + length])
        left = found >= 0
        ends = np.cumsum(np.bincount(word[left], minlength=len(words))) * 4
        ids = found[left].astype("<i4").tobytes()
        return [ids[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]

    def decode(self, ids: list[int]) -> str:
        """The text of a list of ids. Bytes that are no UTF-8 become U+FFFD each.

        Control pieces have no text and do not set apart the bytes around them.
        """
        text = b"".join(map(self.texts.__getitem__, ids)).decode("utf-8", "each byte")
        # The blank put in front of every text goes, but not one that is spelt as a byte.
        return text.removeprefix(" ") if next((k for k in ids if self.texts[k]), None) in self.blank_first else text


@lru_cache(maxsize=1)
def _pieces(model: bytes) -> Pieces:
    """One table of pieces per Python worker."""
    return Pieces(model)


@lru_cache(maxsize=1)
def _known_words(model: bytes) -> dict[str, bytes]:
    """Ids of the words that a Python worker has met, kept from task to task."""
    return {}


def _slices(texts: Iterable[str], limit: int) -> Iterator[list[str]]:
    """Consecutive texts of about ``limit`` characters together."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size >= limit:
            yield held
            held, size = [], 0
    if held:
        yield held


def encode_texts(texts: list[str], pieces: Pieces, known: dict[str, bytes]) -> list[bytes]:
    """Ids of whole texts, as 32-bit integers. ``known`` holds the ids of words and is added to."""
    split = re.compile(" *[^ ]+| +").findall
    words = [split(" " + text.replace(BLANK, " ")) if text else [] for text in texts]
    new = list(set().union(*words) - known.keys())
    for part in _slices(new, SLICE):
        known.update(zip(part, pieces.encode_words(part)))
    found = [b"".join(map(known.__getitem__, own)) for own in words]
    for word in new:
        if len(word) > KNOWN_LENGTH:
            del known[word]
    if len(known) > KNOWN_WORDS:
        known.clear()
    return found


def _encode(model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, known = _pieces(model), _known_words(model)
        for batch in batches:
            first = 0
            for texts in _slices((x.as_py() or "" for x in batch["text"]), SLICE):
                ids = encode_texts(texts, pieces, known)
                offsets = np.append(0, np.cumsum([len(x) // 4 for x in ids])).astype(np.int32)
                lists = pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(ids), np.int32)))
                yield pa.record_batch([batch["doc_id"].slice(first, len(texts)), lists], ["doc_id", "ids"])
                first += len(texts)

    return run


def _decode(model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(model)
        for batch in batches:
            texts = pa.array((pieces.decode(ids.values.tolist()) if ids.is_valid else None for ids in batch["ids"]), pa.string())
            yield pa.record_batch([batch["doc_id"], batch["ids"], texts], ["doc_id", "ids", "text"])

    return run


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """``(doc_id, ids)``: the ids of every whole text, as the sentencepiece library encodes it.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ``model``
    is the content of a BPE model file with byte fallback; others fail. No ids
    for begin or end are added. There is one row per input row; a null or empty
    text has no ids.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_encode(model), "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, model: bytes) -> DataFrame:
    """``(doc_id, ids, text)``: the text of every list of ids, as the sentencepiece library decodes it.

    ``encoded`` needs ``doc_id`` and ``ids``; other columns are ignored. Null
    ids have a null text.
    """
    rows = encoded.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("ids").cast("array<int>").alias("ids"))
    return rows.mapInArrow(_decode(model), "doc_id long, ids array<int>, text string")
