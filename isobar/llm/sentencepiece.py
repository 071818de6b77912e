"""SentencePiece encoding and decoding of whole texts, giant ones in parallel.

The model is a BPE vocabulary with byte fallback. Its encoding of a text is the
one way to tile the text with pieces in which merging would leave every two
neighbours apart. That makes encoding a best-path search over (piece, next
piece) with weight 0 for neighbours that stay apart and minus infinity for the
rest: the piece that ends at a position follows from the pieces before it.

Texts longer than ``chunk_chars`` are cut into chunks of that size, at any
character. A border's state is the piece that covers the character before it.
Each chunk gives a transfer matrix, which says from which states on its left
each state on its right is reached; with weights of 0 and minus infinity the
matrix is a set of pairs. Products of neighbouring matrices, in any grouping,
lead to the one state per border that lies on the path, and then every chunk
traces its own part of the path, independently of the others. Words that no
border cuts are merged on their own, which gives the same pieces.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.llm.common import table, vocabulary_path

MODEL = "piece_bpe_32k.model"
CHUNK_CHARS = 32_768
CACHE_KEYS = 120_000  # of each of a worker's caches, and as many older ones
OUTPUT_ROWS = 500  # sent back at a time, as ids take more room than their text
KEY_CHARS = 100  # longer keys are not kept
MERGED_CHARS = 100  # of a text whose pieces are merged, not searched for

SPACE = "▁"  # stands for a space in pieces
WORD_START = re.compile(r"(?<! ) ")
PIECE_WORD_START = re.compile(f"(?<!{SPACE}){SPACE}")
START = (0, 0)

Span = tuple[int, int]


def stretch_pattern(pieces: list[str]) -> re.Pattern:
    """Pattern of the longest stretches that pieces stay within.

    Letters, digits and other characters rarely share a piece. Characters of
    pieces in which they do are all put in the third class, until every piece
    lies within one stretch.
    """
    loose = {"_"}
    while True:
        chars = re.escape("".join(sorted(loose)))
        pattern = re.compile(rf"{SPACE}*(?:[^\W\d{chars}]+|[^\D{chars}]+|(?:[^\w{SPACE}]|[{chars}])+)|{SPACE}+")
        across = {c for p in pieces if not pattern.fullmatch(p) for c in p if c != SPACE}
        if across <= loose:
            return pattern
        # the rarer side of a mixed piece: anything but plain letters first
        loose |= {c for c in across if not c.isalpha()} - loose or across


class Cache(dict):
    """Keeps what ``make`` returns for a short key.

    When ``CACHE_KEYS`` are there, they become the older ones, and those that
    are asked for again come back from there.
    """

    def __init__(self, make: Callable[[str], bytes]):
        super().__init__()
        self.make = make
        self.older: dict[str, bytes] = {}

    def __missing__(self, key: str) -> bytes:
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if len(key) <= KEY_CHARS:
            if len(self) >= CACHE_KEYS:
                self.older = dict(self)
                self.clear()
            self[key] = value
        return value


class PieceModel:
    """Pieces and merge order of a model file. Ids are packed as 32-bit integers."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = [i for i in range(model.get_piece_size())
               if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.packed = {model.id_to_piece(i): i.to_bytes(4, "little") for i in ids}
        self.rank = {model.id_to_piece(i): -model.get_score(i) for i in ids}
        self.byte_id = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.longest = max(map(len, self.rank))
        self.stretch = stretch_pattern(list(self.rank)).finditer
        self.bytes = [b""] * model.get_piece_size()
        for i in ids:
            self.bytes[i] = model.id_to_piece(i).replace(SPACE, " ").encode()
        for b, i in enumerate(self.byte_id):
            self.bytes[i] = bytes([b])
        self.halves: dict[str, tuple[str, str] | None] = {}
        self.apart: dict[tuple[str, str], bool] = {}

        self.whole = {p for p in self.rank if len(p) == 1 or self.split(p)}
        self.stretches = Cache(lambda text: b"".join(map(self.pack, self.path(text))))
        self.words = Cache(self.word)

    def pack(self, piece: str) -> bytes:
        """Ids of one piece; those of its bytes for a character without a piece."""
        ids = self.packed.get(piece)
        return ids if ids is not None else b"".join(self.byte_id[b].to_bytes(4, "little") for b in piece.encode())

    def merged(self, text: str) -> tuple[list[str], tuple[str, str] | None]:
        """The pieces that merging leaves of a short text, and the two that it merged last."""
        rank, parts, last = self.rank.get, list(text), None
        ranks = [rank(a + b, np.inf) for a, b in zip(text, text[1:])]
        while ranks and (low := min(ranks)) != np.inf:
            i = ranks.index(low)
            last = parts[i], parts.pop(i + 1)
            parts[i] = piece = last[0] + last[1]
            del ranks[i]
            if i:
                ranks[i - 1] = rank(parts[i - 1] + piece, np.inf)
            if i < len(ranks):
                ranks[i] = rank(piece + parts[i + 1], np.inf)
        return parts, last

    def split(self, piece: str) -> tuple[str, str] | None:
        """The two parts whose merge makes ``piece``; none if merging never makes it."""
        if piece not in self.halves:
            parts, last = self.merged(piece)
            self.halves[piece] = last if len(parts) == 1 else None
        return self.halves[piece]

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether merging makes ``left`` and ``right`` side by side and leaves them so.

        Walks back through the merges that made the two, latest first: no pair
        across the border may have come up for merging before one of them.
        """
        key = left, right
        rank, before, ties_win = self.rank, np.inf, True
        while True:
            across = rank.get(left + right)
            if across is not None and (across < before or ties_win and across == before):
                apart = False
                break
            made_left = rank[left] if len(left) > 1 else -1.0
            made_right = rank[right] if len(right) > 1 else -1.0
            if made_left < 0 and made_right < 0:
                apart = True
                break
            if made_left > made_right:
                before, ties_win, left = made_left, False, self.split(left)[1]
            else:
                before, ties_win, right = made_right, True, self.split(right)[0]
        if len(self.apart) >= CACHE_KEYS:
            self.apart.clear()
        self.apart[key] = apart
        return apart

    def ends(self, text: str, start: int, stop: int, before: Span | None = None) -> dict[int, int]:
        """For each position up to ``stop`` that a tiling from ``start`` reaches,
        where the piece that ends there starts. ``before``: the piece before ``start``."""
        whole, longest, apart = self.whole, self.longest, self.apart
        came = {} if before is None else {start: before[0]}
        # the piece that ends at each position from start on
        last: list[str | None] = [text[before[0]:start] if before else "", *[None] * (stop - start)]
        for end in range(start + 1, stop + 1):
            for begin in range(end - 1, max(start, end - longest) - 1, -1):
                left = last[begin - start]
                if left is None:
                    continue
                piece = text[begin:end]
                if piece not in whole and end - begin > 1:
                    continue
                stay = not left or apart.get((left, piece))
                if stay is None:
                    stay = self.stay_apart(left, piece)
                if stay:
                    came[end], last[end - start] = begin, piece
                    break
        return came

    def path(self, text: str) -> list[str]:
        """The pieces of a text by itself.

        Merging takes the square of the length, and following the path is linear.
        """
        if len(text) <= MERGED_CHARS:
            return self.merged(text)[0]
        return [text[start:end] for start, end in trace(self.ends(text, 0, len(text)), 0, len(text))]

    def word(self, word: str) -> bytes:
        """Ids of a word and the space before it."""
        text = SPACE + word.replace(" ", SPACE)
        if not word.isalpha():
            first, *others = [m.group() for m in self.stretch(text)]
            if others:
                return self.words[first[1:]] + b"".join(map(self.stretches.__getitem__, others))
        return b"".join(map(self.pack, self.path(text)))

    def borders(self, text: str, start: int, stop: int) -> list[int]:
        """Positions within ``(start, stop)`` that no piece crosses."""
        low = max(0, start - self.longest)
        return [m.start() for m in self.stretch(text, low, stop + self.longest) if start < m.start() < stop and m.start() > low]

    # Giant texts: ``text`` is a chunk with what pieces may reach of its neighbours.

    def covering(self, text: str, at: int) -> list[Span]:
        """The states of the border ``at``: pieces that hold the character before it."""
        return [(s, e) for s in range(max(0, at - self.longest), at)
                for e in range(at, min(len(text), s + self.longest) + 1)
                if e - s == 1 or text[s:e] in self.whole]

    def transfer(self, text: str, low: int, high: int, first: bool) -> set[tuple[Span, Span]]:
        """Pairs of a state at ``low`` and a state at ``high`` that a tiling joins."""
        cuts = self.borders(text, low, high)
        states = [START] if first else self.covering(text, low)
        stop = min(len(text), high + self.longest)
        last = high == len(text)

        def reached(start: int, before: Span | None) -> set[Span]:
            came = self.ends(text, start, stop, before)
            return {(s, e) for e, s in came.items() if s < high <= e and s >= start and (not last or e == high)}

        if not cuts:
            return {(state, end) for state in states
                    for end in ({state} if state[1] >= high else reached(state[1], None if first else state))}
        # all tilings meet at a position that no piece crosses
        alive = [state for state in states if state[1] <= cuts[0] and (
            state[1] == cuts[0] or cuts[0] in self.ends(text, state[1], cuts[0], None if first else state))]
        return {(state, end) for end in reached(cuts[-1], None) for state in alive}

    def traced(self, text: str, low: int, high: int, left: Span, right: Span, first: bool) -> bytes:
        """Ids of the pieces after state ``left`` up to and with state ``right``."""
        if left == right and not first:
            return b""
        start, stop = left[1], right[1]
        starts = [m.start() for m in PIECE_WORD_START.finditer(text, start + 1, stop)]
        cut = starts[0] if starts else stop
        head = trace(self.ends(text, start, cut, None if first else left), start, cut)
        ids = [self.pack(text[s:e]) for s, e in head]
        if starts:  # whole words, and the part of the last one that is this chunk's
            ids += [self.words[text[s + 1:e]] for s, e in zip(starts, starts[1:])]
            ids += map(self.pack, self.path(text[starts[-1]:stop]))
        return b"".join(ids)

    def encode(self, text: str | None) -> np.ndarray:
        words = WORD_START.split(" " + text.replace(SPACE, " "))[1:] if text else []
        return np.frombuffer(b"".join(map(self.words.__getitem__, words)), "<i4")

    def decode(self, ids: np.ndarray) -> str:
        """The text whose ids these are; ``▁`` itself comes back as a space."""
        return b"".join(map(self.bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


def trace(came: dict[int, int], start: int, end: int) -> list[Span]:
    """The pieces from ``start`` to ``end``, followed back from the end."""
    spans = []
    while end > start:
        spans.append((came[end], end))
        end = came[end]
    return spans[::-1]


@lru_cache(maxsize=2)
def piece_model(path: str) -> PieceModel:
    """One model per worker process."""
    return PieceModel(path)


# Chunks of giant texts. Positions in a state count from its border.

CHUNK = "text_key string, chunk int, low int, high int, piece string"
LINK = "left_start int, left_end int, right_start int, right_end int"


def chunks(text: str, size: int, margin: int) -> Iterator[tuple[int, int, int, str]]:
    """Number, borders and characters of each chunk, with ``margin`` more on either side."""
    text = (" " + text).replace(" ", SPACE)
    for i, at in enumerate(range(0, len(text), size)):
        begin = max(0, at - margin)
        yield i, at - begin, min(at + size, len(text)) - begin, text[begin:at + size + margin]


def moved(state: Span, by: int) -> Span:
    return state[0] + by, state[1] + by


def transfer_matrix(model: PieceModel, chunk: int, low: int, high: int, piece: str) -> list[tuple]:
    return sorted((*moved(a, -low), *moved(b, -high)) for a, b in model.transfer(piece, low, high, chunk == 0))


def product(left: set[tuple], right: set[tuple]) -> set[tuple]:
    """The matrix of two stretches that follow each other: entries that meet in a state between them."""
    onward = defaultdict(list)
    for entry in right:
        onward[entry[:2]].append(entry[2:])
    return {entry[:2] + end for entry in left for end in onward[entry[2:]]}


def best_path(matrices: list[set[tuple]]) -> list[tuple]:
    """The one entry of each chunk's matrix that lies on the path through all of them.

    Neighbours are multiplied pair by pair until one matrix stands for the whole text.
    Its entry for the start is then resolved back into those of the two halves, and so on.
    """
    levels = [matrices]
    while len(levels[-1]) > 1:
        row = levels[-1]
        levels.append([product(*row[i:i + 2]) if i + 1 < len(row) else row[i] for i in range(0, len(row), 2)])
    path = [entry for entry in levels[-1][0] if entry[:2] == START]
    for row in reversed(levels[:-1]):
        halves = []
        for i, entry in enumerate(path):
            if 2 * i + 1 == len(row):
                halves.append(entry)
                continue
            ends = {e[:2] for e in row[2 * i + 1] if e[2:] == entry[2:]}
            first = next(e for e in row[2 * i] if e[:2] == entry[:2] and e[2:] in ends)
            halves += [first, first[2:] + entry[2:]]
        path = halves
    return path


def encode_giants(texts: DataFrame, chunk_chars: int, model: str, folder: str | None) -> DataFrame:
    """``text_key, token_ids`` of distinct long texts, each worked on by many tasks."""

    def load() -> PieceModel:
        return piece_model(vocabulary_path(model, folder))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        margin = load().longest + 1
        for batch in batches:
            for key, text in zip(batch.text_key, batch.text):
                yield pd.DataFrame([(key, *c) for c in chunks(text.replace(SPACE, " "), chunk_chars, margin)],
                                   columns=["text_key", "chunk", "low", "high", "piece"])

    @F.pandas_udf(f"array<struct<{LINK.replace(' int', ':int')}>>")
    def transfers(chunk: pd.Series, low: pd.Series, high: pd.Series, piece: pd.Series) -> pd.Series:
        return pd.Series([transfer_matrix(load(), *row) for row in zip(chunk, low, high, piece)])

    @F.pandas_udf(f"array<struct<{LINK.replace(' int', ':int')}>>")
    def combined(matrices: pd.Series) -> pd.Series:
        return pd.Series([best_path([{tuple(link.values()) for link in m["links"]} for m in row]) for row in matrices])

    @F.pandas_udf("array<int>")
    def traced(chunk: pd.Series, low: pd.Series, high: pd.Series, piece: pd.Series, link: pd.DataFrame) -> pd.Series:
        return pd.Series([
            np.frombuffer(load().traced(text, a, b, moved(on[:2], a), moved(on[2:], b), i == 0), "<i4")
            for i, a, b, text, on in zip(chunk, low, high, piece, link.itertuples(index=False, name=None))])

    spread = texts.mapInPandas(cut, CHUNK).repartition("text_key", "chunk")
    paths = (spread.select("text_key", "chunk", transfers("chunk", "low", "high", "piece").alias("links"))
                   .groupBy("text_key").agg(F.sort_array(F.collect_list(F.struct("chunk", "links"))).alias("matrices"))
                   .select("text_key", F.posexplode(combined("matrices")).alias("chunk", "link")))
    return (spread.join(paths, ["text_key", "chunk"])
                  .select("text_key", "chunk", traced("chunk", "low", "high", "piece", "link").alias("ids"))
                  .groupBy("text_key").agg(F.sort_array(F.collect_list(F.struct("chunk", "ids"))).alias("parts"))
                  .select("text_key", F.flatten("parts.ids").alias("token_ids")))


def encoded(text: Column | str, model: str = MODEL, folder: str | None = None) -> Column:
    """Column expression: ``token_ids`` of ``text``, encoded in one go, and whether
    they decode to it (``restored``); no ids for null or empty."""

    @F.pandas_udf("token_ids array<int>, restored boolean")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pieces = piece_model(vocabulary_path(model, folder))
        for texts in (b[i:i + OUTPUT_ROWS] for b in batches for i in range(0, len(b), OUTPUT_ROWS)):
            ids = [pieces.encode(t) for t in texts]
            yield pd.DataFrame({"token_ids": ids, "restored": [pieces.decode(i) == (t or "") for i, t in zip(ids, texts)]})

    return encode(text)


def decoded(ids: Column | str, model: str = MODEL, folder: str | None = None) -> Column:
    """Column expression: the text that ``ids`` stand for."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pieces = piece_model(vocabulary_path(model, folder))
        for rows in batches:
            yield pd.Series([pieces.decode(row) for row in rows])

    return decode(ids)


def encode_documents(docs: DataFrame, chunk_chars: int = CHUNK_CHARS, model: str = MODEL,
                     folder: str | None = None) -> DataFrame:
    """``doc_id, token_ids, restored`` of every row; no ids for a null or empty text.

    ``restored`` says whether decoding the ids gives the text back. Repeated rows
    stay, and other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    giant = F.coalesce(F.length("text") > chunk_chars, F.lit(False))
    giants = docs.where(giant).withColumn("text_key", F.sha2("text", 256))
    ids = encode_giants(giants.select("text_key", "text").dropDuplicates(["text_key"]), chunk_chars, model, folder)
    whole = docs.where(~giant).select("doc_id", encoded("text", model, folder).alias("__encoded"))
    joined = giants.join(ids.withColumnRenamed("token_ids", "__ids"), "text_key")
    return whole.select("doc_id", "__encoded.*").unionByName(joined.select(
        "doc_id", F.col("__ids").alias("token_ids"), (decoded("__ids", model, folder) == F.col("text")).alias("restored")))


def encode_and_restore(docs: DataFrame, **options) -> DataFrame:
    """Piece ids of every document, their number, and whether decoding restores the text."""
    return encode_documents(docs, **options).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids", "restored")


def run_encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document under the 32k piece vocabulary."""
    return encode_and_restore(table(spark, tables_dir, "documents"))
