"""Aligning the tokens of two vocabularies over the same texts.

Vocabulary A is a byte-level BPE, B a piece vocabulary. Both cover a text's bytes,
so their tokens align where they end at the same byte: such places cut the tokens
into groups. Most groups hold one token of each, and a stretch of them keeps the
difference of the two token numbers the same. So the search compares the tokens'
ends along that diagonal, in steps that double while all agree, and jumps to where
they part. There it walks to the next common end, which gives the new difference.

Two tokens are linked where their bytes overlap. How many documents of the corpus
link a pair of ids says how well the two ids match. Each portion of documents sends
the pairs it has once, with their number of documents, and gets the sums back.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isobar.llm.common import stored, table, vocabulary_path
from isobar.llm.packing import bucketed, pack, unpack
from isobar.llm.token_counts import PRE_TOKEN, byte_letters
from isobar.llm.words import PORTION_BYTES, portions

VOCABULARY_A = "byte_bpe_50k.json"
VOCABULARY_B = "piece_bpe_32k.model"
BUCKET_BYTES = 16_000_000  # of text whose pairs meet in one bucket

# No token of either vocabulary crosses the border before such a space.
WORD_START = re.compile(r"(?<! ) (?=\S)")

COUNTS = "n_a long, n_b long, n_groups long, n_links long, groups string"


class Vocabularies:
    """Tokens of words under both vocabularies, and the bytes of every id."""

    def __init__(self, path_a: str, path_b: str):
        with open(path_a, encoding="utf-8") as file:
            spec = json.load(file)
        special = {t["content"] for t in spec["added_tokens"]}
        byte_of = {letter: byte for byte, letter in enumerate(byte_letters())}
        ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in spec["model"]["vocab"].items() if token not in special}
        # ids follow the order of merges, so they serve as ranks
        self.encode_a = tiktoken.Encoding("a", pat_str=PRE_TOKEN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.model = sentencepiece.SentencePieceProcessor(model_file=path_b)
        size_a, size_b = max(ranks.values()) + 1, self.model.get_piece_size()
        self.bytes_a = np.zeros(size_a, np.int64)
        self.bytes_a[list(ranks.values())] = list(map(len, ranks))
        self.pieces = [bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()
                       for i, piece in enumerate(map(self.model.id_to_piece, range(size_b)))]
        self.bytes_b = np.array(list(map(len, self.pieces)))
        self.size_a, self.size_b = size_a, size_b
        self.pair = np.uint32 if size_a * size_b < 2 ** 32 else np.uint64
        # an id as text, as an inner and as the last token of its side of a group
        self.shown = [f"{i}{end}" for i in range(size_a) for end in ",|"] + [f"{i}{end}" for i in range(size_b) for end in ",;"]

    def tokens(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """``ids_a, ids_b, ends_a, ends_b`` of all texts, and how many of the ids each text and those before have.

        Texts that B doesn't give back unchanged have none.
        """
        rows = []
        for text in texts:
            words = WORD_START.split(" " + text) if text else []
            if words:
                first = words.pop(0)  # empty, unless the text begins with white space
                if first:
                    words.insert(0, first[1:])
            rows.append(words)
        encoded = pa.array([word for words in rows for word in words], pa.string()).dictionary_encode()
        distinct, word = encoded.dictionary.to_pylist(), encoded.indices.to_numpy()
        ids_b = self.model.encode(distinct, num_threads=1)
        exact = np.fromiter((b"".join(map(self.pieces.__getitem__, ids)) == b" " + w.encode() for ids, w in zip(ids_b, distinct)),
                            bool, len(distinct))
        row = np.repeat(np.arange(len(rows)), list(map(len, rows)))
        lost = np.zeros(len(rows), bool)
        lost[row[~exact[word]]] = True
        word, row = word[~lost[row]], row[~lost[row]]
        found = []
        for ids in ([self.encode_a(" " + w) for w in distinct], ids_b):
            sizes = np.fromiter(map(len, ids), np.int64, len(ids))
            every = np.fromiter((i for some in ids for i in some), np.int64, sizes.sum())
            n = sizes[word]
            found.append(every[np.repeat((np.cumsum(sizes) - sizes)[word] - np.cumsum(n) + n, n) + np.arange(n.sum())])
            found.append(np.cumsum(np.bincount(row, n, len(rows)).astype(np.int64)))
        return found[0], found[2], found[1], found[3]


@lru_cache(maxsize=2)
def vocabularies(path_a: str, path_b: str) -> Vocabularies:
    """One pair of vocabularies per worker process."""
    return Vocabularies(path_a, path_b)


def inner_links(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``a, b, side``: tokens that overlap and don't end together, and which of the two ends first (0 or 1).

    ``ends_a`` and ``ends_b`` are the last bytes of the tokens over the same bytes.
    """
    width, n = 8, len(ends_a)
    # behind the last tokens the two differ, so no step leads beyond them
    a, b = np.append(ends_a, -1), np.append(ends_b, -2)
    bytes_a, bytes_b = a.astype(np.int64).tobytes(), b.astype(np.int64).tobytes()
    a, b = a.tolist(), b.tolist()
    found_a, found_b, side = [], [], []
    i = shift = 0
    while True:
        step = 1
        at, other = i * width, (i + shift) * width
        while bytes_a[at:at + step * width] == bytes_b[other:other + step * width]:
            at, other = at + step * width, other + step * width
            step *= 2
        while step > 1:
            step //= 2
            if bytes_a[at:at + step * width] == bytes_b[other:other + step * width]:
                at, other = at + step * width, other + step * width
        i = at // width
        if i == n:
            return np.array(found_a, np.int64), np.array(found_b, np.int64), np.array(side, np.int64)
        j = i + shift
        x, y = a[i], b[j]
        while x != y:
            found_a.append(i)
            found_b.append(j)
            if x < y:
                side.append(0)
                i += 1
                x = a[i]
            else:
                side.append(1)
                j += 1
                y = b[j]
        i, shift = i + 1, j - i


def aligned(batch: pa.RecordBatch, part: int, both: Vocabularies, hashed: bool) -> pa.RecordBatch:
    """Groups, links and pairs of the texts of a portion."""
    ids_a, ids_b, until_a, until_b = both.tokens(batch["text"].to_pylist())
    inner_a, inner_b, side = inner_links(np.cumsum(both.bytes_a[ids_a]), np.cumsum(both.bytes_b[ids_b]))
    last_a, last_b = np.ones(len(ids_a), bool), np.ones(len(ids_b), bool)
    last_a[inner_a[side == 0]] = False
    last_b[inner_b[side == 1]] = False
    end_a, end_b = np.flatnonzero(last_a), np.flatnonzero(last_b)

    # the tokens in the order in which groups are written, the A side of each first
    group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
    written = np.empty(len(ids_a) + len(ids_b), np.int64)
    written[np.arange(len(ids_a)) + np.concatenate([[0], end_b + 1])[group_a]] = 2 * ids_a + last_a
    written[np.arange(len(ids_b)) + (end_a + 1)[group_b]] = 2 * (both.size_a + ids_b) + last_b
    groups, start = [], 0
    for stop in (until_a + until_b).tolist():
        text = "".join(map(both.shown.__getitem__, written[start:stop].tolist()))[:-1]
        groups.append(hashlib.sha256(text.encode()).hexdigest() if hashed and text else text)
        start = stop

    link_a, link_b = np.concatenate([end_a, inner_a]), np.concatenate([end_b, inner_b])
    row = np.searchsorted(until_a, link_a, "right")
    pairs = ids_a[link_a] * both.size_b + ids_b[link_b]
    entries, times = np.unique(row * (both.size_a * both.size_b) + pairs, return_counts=True)
    of, entries = np.divmod(entries, both.size_a * both.size_b)
    starts, ends = (np.searchsorted(of, np.arange(len(batch)), where) for where in ("left", "right"))
    return pa.RecordBatch.from_arrays([
        batch["doc_id"], *(pa.array(np.diff(x, prepend=0)) for x in (until_a, until_b, np.searchsorted(end_a, until_a))),
        pa.array(np.bincount(row, minlength=len(batch))), pa.array(groups, pa.string()), pa.array(np.full(len(batch), part)),
        pack(entries.astype(both.pair), starts, ends), pack(times.astype(np.uint32), starts, ends)],
        names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "part", "pairs", "times"])


class Aligner:
    """Aligns documents under two vocabularies, files of the folder ``folder``."""

    def __init__(self, vocabulary_a: str = VOCABULARY_A, vocabulary_b: str = VOCABULARY_B, folder: str | None = None):
        self.files = vocabulary_a, vocabulary_b
        self.folder = folder

    def load(self) -> Vocabularies:
        return vocabularies(*(vocabulary_path(name, self.folder) for name in self.files))

    def groups(self, docs: DataFrame, hashed: bool = False, portion_bytes: int = PORTION_BYTES) -> DataFrame:
        """``doc_id, n_a, n_b, n_groups, n_links, groups`` of every row, and its ``pairs`` of ids with their ``times``.

        ``groups`` reads ``a1,a2|b1;a3|b2,b3``, the ids of A and B in each group, or is
        the hash of that. Null and empty texts, and those that B doesn't give back
        unchanged, have no tokens: the numbers are 0 and ``groups`` is empty. Repeated
        rows stay; other columns are ignored.
        """
        def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            both, first = self.load(), TaskContext.get().partitionId() << 32
            for number, batch in enumerate(portions(batches, portion_bytes)):
                yield aligned(batch, first + number, both, hashed)

        schema = T.StructType([docs.schema["doc_id"], *T.StructType.fromDDL(f"{COUNTS}, part long, pairs binary, times binary")])
        return docs.select("doc_id", "text").mapInArrow(work, schema)

    def with_counts(self, docs: DataFrame, hashed: bool = False, portion_bytes: int = PORTION_BYTES,
                    bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
        """The numbers and ``groups`` of every row, with ``n_best`` and ``count_sum``.

        A pair's count is the number of rows that link it. ``count_sum`` adds up the
        counts of a row's links, and ``n_best`` of them have the highest count of their A id.
        """
        size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        buckets = size // bucket_bytes + 1
        rows = stored(self.groups(docs, hashed, portion_bytes), "aligned")

        def part_pairs(table: pa.Table) -> pa.Table:
            pairs, docs_with = np.unique(unpack(table["pairs"], self.load().pair)[0], return_counts=True)
            return bucketed(table["part"][0].as_py(), pairs, docs_with, buckets)

        def totals(table: pa.Table) -> pa.Table:
            pairs, starts, ends = unpack(table["keys"], self.load().pair)
            distinct, at = np.unique(pairs, return_inverse=True)
            total = np.zeros(len(distinct), np.int64)
            np.add.at(total, at, unpack(table["found"], np.int64)[0])
            return pa.table({"part": table["part"], "keys": table["keys"], "found": pack(total[at], starts, ends)})

        def highest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            both, best = self.load(), None
            for batch in batches:
                best = np.zeros(both.size_a, np.int64) if best is None else best
                np.maximum.at(best, (unpack(batch["keys"], both.pair)[0] // both.size_b).astype(np.int64), unpack(batch["found"], np.int64)[0])
            if best is not None:
                yield pa.RecordBatch.from_pydict({"id": np.flatnonzero(best), "best": best[best > 0]})

        counts = stored(rows.groupBy("part").applyInArrow(part_pairs, "bucket long, part long, keys binary, found binary")
                            .groupBy("bucket").applyInArrow(totals, "part long, keys binary, found binary"), "pair-counts")
        # one row for each id of vocabulary A at most
        best_of = dict(counts.mapInArrow(highest, "id long, best long").groupBy("id").agg(F.max("best")).collect())

        def summed(table: pa.Table, found: pa.Table) -> pa.Table:
            both = self.load()
            known, count = unpack(found["keys"], both.pair)[0], unpack(found["found"], np.int64)[0]
            order = np.argsort(known)
            pairs, _, ends = unpack(table["pairs"], both.pair)
            times = unpack(table["times"], np.uint32)[0].astype(np.int64)
            count = count[order][np.searchsorted(known[order], pairs)]
            best = np.fromiter((best_of.get(i, 0) for i in range(both.size_a)), np.int64, both.size_a)[(pairs // both.size_b).astype(np.int64)]
            sums = (np.diff(np.concatenate([[0], np.cumsum(x)])[ends], prepend=0) for x in (times * (count == best), times * count))
            return table.select(shown).append_column("n_best", pa.array(next(sums))).append_column("count_sum", pa.array(next(sums)))

        shown = ["doc_id", *T.StructType.fromDDL(COUNTS).names]
        schema = T.StructType([*(rows.schema[name] for name in shown), *T.StructType.fromDDL("n_best long, count_sum long")])
        return rows.groupBy("part").cogroup(counts.groupBy("part")).applyInArrow(summed, schema)


def run_align_vocabularies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of the two vocabularies align in every document."""
    found = Aligner().with_counts(table(spark, tables_dir, "documents"), hashed=True)
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
