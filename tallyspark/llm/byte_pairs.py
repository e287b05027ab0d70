"""Byte-level byte-pair encoding of text columns, and back, by the rank file of a public tokenizer.

Each task holds the vocabulary and its merges as tables of an in-process DuckDB
connection. Words that are tokens themselves are looked up. The others are laid
out as one row per byte, and a recursive query joins neighbouring rows with the
merges and contracts the pair of lowest rank in every word until none is left.
"""

from __future__ import annotations

import base64
import sys
from collections.abc import Iterator
from itertools import chain

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# How texts are cut into words before merging: the pattern published with these rank files.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SLICE_CHARS, CACHED_WORDS = 1 << 21, 400_000

# ``todo`` has one row for each token of a word: its place, and the place and token that
# follow. Each step takes the merge of lowest rank in every word, the leftmost of equal ones. The
# row after the pair becomes the merged token, the row of its first token goes.
MERGE_PAIRS = """
WITH RECURSIVE steps AS (
    SELECT word, place, token, next, following, 0 AS step FROM todo
    UNION ALL
    SELECT word, if(place = second_place, first_place, place), if(place = second_place, merge, token),
           next, if(next = first_place, merge, following), step + 1
    FROM steps JOIN (
        SELECT word, min(merged) AS merge, (min(spot) % 4294967296)::INT AS first_place, arg_min(next, spot) AS second_place
        FROM (SELECT word, next, merged, merged * 4294967296 + place AS spot
              FROM steps JOIN merges ON token = first AND following = second)
        GROUP BY word) USING (word)
    WHERE place <> first_place)
"""
# For long words: each step contracts all places where the pair occurs, from left to right, so that
# a run of one character takes few steps. ``repeats`` says that this gives the same tokens,
# because nothing made of the merged token comes before it.
MERGE_REPEATS = """
WITH RECURSIVE steps AS (
    SELECT word, place, token, 0 AS step FROM todo
    UNION ALL
    SELECT word, place, if(joined, merged, token), step + 1 FROM (
        SELECT *, lag(joined) OVER places AS taken FROM (
            SELECT word, place, token, step, merged, coalesce(merged = best, false) AND if(repeats,
                (nth - coalesce(max(nth) FILTER (merged IS DISTINCT FROM best) OVER upto, 0)) % 2 = 1,
                count(*) FILTER (merged = best) OVER upto = 1) AS joined
            FROM (
                SELECT near.*, merged, repeats, min(merged) OVER (PARTITION BY word) AS best
                FROM (SELECT *, row_number() OVER places AS nth, lead(token) OVER places AS following
                      FROM steps WINDOW places AS (PARTITION BY word ORDER BY place)) near
                LEFT JOIN merges ON token = first AND following = second)
            WHERE best IS NOT NULL
            WINDOW upto AS (PARTITION BY word ORDER BY place ROWS UNBOUNDED PRECEDING))
        WINDOW places AS (PARTITION BY word ORDER BY place))
    WHERE taken IS DISTINCT FROM true)
"""
JOIN_PIECES = "SELECT doc, string_agg(piece, '' ORDER BY place) FROM ids JOIN pieces USING (token) GROUP BY doc"
LONG_WORD = 100


class Vocabulary:
    """Tokens by their id, and the pairs that merge into each: plain arrays, sent to every task."""

    def __init__(self, rank_file: str):
        with open(rank_file, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        pairs = [(self.ranks[t[:i]], self.ranks[t[i:]], rank) for t, rank in self.ranks.items()
                 for i in range(1, len(t)) if t[:i] in self.ranks and t[i:] in self.ranks]
        self.merges = np.array(pairs, np.int32).reshape(-1, 3)
        part_of = np.full(max(self.ranks.values(), default=0) + 1, np.iinfo(np.int32).max, np.int32)
        np.minimum.at(part_of, self.merges[:, :2].ravel(), self.merges[:, 2].repeat(2))
        self.repeats = part_of[self.merges[:, 2]] > self.merges[:, 2]
        # Bytes that no token holds side by side never meet, so a word can be cut between them.
        self.joins = np.zeros((256, 256), bool)
        for t in self.ranks:
            self.joins[list(t[:-1]), list(t[1:])] = True

    def connect(self) -> duckdb.DuckDBPyConnection:
        """A connection that works in memory alone, on one thread."""
        con = duckdb.connect(config={"threads": 1, "temp_directory": "", "memory_limit": "1GB"})
        first, second, merged = self.merges.T
        con.register("m", pa.table({"first": first, "second": second, "merged": merged, "repeats": self.repeats}))
        con.execute("CREATE TABLE merges AS FROM m")
        # Bytes as text of one character for each byte, which DuckDB can join in order.
        con.register("t", pa.table({"token": pa.array(self.ranks.values(), pa.int32()), "piece": [t.decode("latin-1") for t in self.ranks]}))
        con.execute("CREATE TABLE pieces AS FROM t")
        return con


class _Encoder:
    """Tokens of words, remembered while a task lasts, each word's as the bytes of 32-bit integers."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self.con, self.known = vocabulary, vocabulary.connect(), {}
        self.bytes = np.array([vocabulary.ranks[bytes([b])] for b in range(256)], np.int32)

    def learn(self, words: set[str]) -> None:
        if len(self.known) > CACHED_WORDS:
            self.known = {}
        new = [(w, w.encode()) for w in words if w not in self.known]
        ranks = self.vocabulary.ranks
        self.known.update((w, ranks[b].to_bytes(4, sys.byteorder)) for w, b in new if b in ranks)
        new = [(w, b) for w, b in new if b not in ranks]
        if not new:
            return
        data = np.frombuffer(b"".join(b for _, b in new), np.uint8)
        starts = np.cumsum([0, *[len(b) for _, b in new[:-1]]])
        cut = np.r_[True, ~self.vocabulary.joins[data[:-1], data[1:]]]
        cut[starts] = True
        part, token, next_ = np.cumsum(cut, dtype=np.int32) - 1, self.bytes[data], np.arange(1, len(data) + 1, dtype=np.int32)
        next_[np.r_[cut[1:], True]] = -1
        rows = pa.table({"word": part, "place": np.arange(len(data), dtype=np.int32), "token": token, "next": next_,
                         "following": np.where(next_ < 0, -1, np.roll(token, -1))})
        long = np.bincount(part)[part] > LONG_WORD
        merged = pa.concat_tables([self._merge(MERGE_PAIRS, rows.filter(pa.array(~long))),
                                   self._merge(MERGE_REPEATS, rows.filter(pa.array(long)))])
        places, tokens = (merged.column(c).to_numpy() for c in ("place", "token"))
        order = np.argsort(places)
        tokens = tokens[order].astype(np.int32).tobytes()
        first = (4 * np.searchsorted(places[order], starts)).tolist() + [len(tokens)]
        self.known.update((w, tokens[a:b]) for (w, _), a, b in zip(new, first, first[1:]))

    def tokens(self, words: list[str]) -> np.ndarray:
        """The tokens of learned words, one after the other."""
        return np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32)

    def _merge(self, steps: str, todo: pa.Table) -> pa.Table:
        """The tokens that are left in the last step of each word."""
        self.con.register("todo", todo)
        rows = self.con.sql(steps + "SELECT word, step, place, token FROM steps").to_arrow_table()
        word, step = (rows.column(c).to_numpy() for c in ("word", "step"))
        last = np.zeros(word.max(initial=0) + 1, step.dtype)
        np.maximum.at(last, word, step)
        return rows.select(["place", "token"]).filter(pa.array(step == last[word]))


def _slices(pattern: regex.Pattern, text: str) -> Iterator[list[str]]:
    """The words of a text, some at a time."""
    held, size = [], 0
    for match in pattern.finditer(text):
        held.append(match[0])
        size += len(held[-1])
        if size >= SLICE_CHARS:
            yield held
            held, size = [], 0
    yield held


def encode(docs: DataFrame, vocabulary: Vocabulary, words: str = WORDS) -> DataFrame:
    """``doc_id, tokens``: the token ids of each text of ``doc_id, text``. Null texts have none.

    Strings of special tokens are ordinary text. Repeated rows are encoded each, other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # as large as the rank file

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, pattern = _Encoder(shared.value), regex.compile(words)
        for batch in batches:
            ids, texts = batch.column("doc_id"), batch.column("text").to_pylist()
            at = 0
            while at < len(texts):
                start, size, found = at, 0, []
                while at < len(texts) and size < SLICE_CHARS:
                    text = texts[at] or ""
                    found.append(pattern.findall(text) if len(text) <= SLICE_CHARS else None)
                    at, size = at + 1, size + len(text)
                encoder.learn(set(chain.from_iterable(f for f in found if f)))
                rows = []
                for f, text in zip(found, texts[start:at]):
                    if f is None:
                        pieces = []
                        for part in _slices(pattern, text):
                            encoder.learn(set(part))
                            pieces.append(encoder.tokens(part))
                        rows.append(np.concatenate(pieces))
                    else:
                        rows.append(encoder.tokens(f))
                bounds = np.cumsum([0, *map(len, rows)]).astype(np.int32)
                tokens = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(rows)))
                yield pa.RecordBatch.from_arrays([ids.slice(start, at - start), tokens], names=["doc_id", "tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, tokens array<int>")


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded``, the bytes that ``tokens`` stand for. No tokens or null give no bytes."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    names = [*encoded.columns, "decoded"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        con = shared.value.connect()
        for batch in batches:
            ends = np.cumsum(batch.column("tokens").value_lengths().fill_null(0).to_numpy())
            start = 0
            while start < len(ends):
                held = ends[start - 1] if start else 0
                part = batch.slice(start, max(1, np.searchsorted(ends, held + SLICE_CHARS) - start))
                tokens = part.column("tokens")
                con.register("ids", pa.table({
                    "doc": pc.list_parent_indices(tokens), "token": tokens.flatten(), "place": np.arange(len(tokens.flatten()))}))
                texts = con.sql(JOIN_PIECES).fetchall()
                decoded = [b""] * part.num_rows
                for doc, text in texts:
                    decoded[doc] = text.encode("latin-1")
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(decoded, pa.binary())], names=names)
                start += part.num_rows

    return encoded.mapInArrow(run, T.StructType([*encoded.schema.fields, T.StructField("decoded", T.BinaryType())]))
