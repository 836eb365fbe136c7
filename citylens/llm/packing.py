"""Pack tokenised documents into as few fixed-length sequences as possible.

Minimum bin slack: for each sequence, a subset-sum search over the lengths still
available finds the fullest combination, which is then taken out.  The search
runs on counts of pieces per length, at most one count for each length up to a
sequence's, so its size does not grow with the data; a combination is used as
often as its lengths last.  Spark tokenises the documents, counts the lengths,
ranks the pieces of each length in parallel and looks up their places.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citylens.llm.tables import read_table
from citylens.sources.sinks import materialise

SEQUENCE_TOKENS = 2048
#: Words whose tokens a worker remembers before it starts anew.
KNOWN_WORDS = 200_000

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
# How byte-level vocabularies of this kind cut a text before they look up its parts.
_WORD_PATTERN = r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# A space with white space on either side (or at the end) may share a token with it.
_JOINED_SPACE = re.compile(r"\s \s|\s \Z")


def _byte_ranks(path: str) -> dict[bytes, int]:
    """A byte-level vocabulary file's tokens as bytes, without its special ones.

    The file writes printable bytes as themselves and the others, in order, as
    the characters from 256 on.
    """
    with open(path, encoding="utf-8") as file:
        parts = json.load(file)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in plain}
    byte |= {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
    special = {t["content"] for t in parts["added_tokens"]}
    return {bytes(byte[c] for c in token): i for token, i in parts["model"]["vocab"].items() if token not in special}


class Tokens:
    """Token ids of whole texts as packed unsigned 32-bit integers.

    For byte-level vocabularies whose words begin at the space before them: a
    text's ids are those of its space-separated parts, each with its space.
    Parts are encoded once and remembered.  Texts with runs of white space are
    encoded whole.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_file(path)
        self.whole.encode_special_tokens = True  # their names in a text are ordinary text
        self.words = tiktoken.Encoding("words", pat_str=_WORD_PATTERN, mergeable_ranks=_byte_ranks(path),
                                       special_tokens={})
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        if _JOINED_SPACE.search(text):
            return np.asarray(self.whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        first, *rest = text.split(" ")
        known, encode = self.known, self.words.encode_ordinary
        if len(known) > KNOWN_WORDS:
            known.clear()
        for word in rest:
            if word not in known:
                known[word] = array("I", encode(" " + word)).tobytes()
        return array("I", encode(first)).tobytes() + b"".join([known[w] for w in rest])


@lru_cache(maxsize=1)
def _tokens(path: str) -> Tokens:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokens(path)


def _cut(path: str, most: int, end_id: int):
    end = np.asarray([end_id], "<u4").tobytes()

    def run(batches):
        tokens = _tokens(path)
        for batch in batches:
            out = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = tokens.encode(text.as_py() or "") + end
                n, start, piece = len(ids) // 4, 0, 0
                while start < n:
                    stop = start + ((n - start) % most or most)
                    out.append((doc, piece, start, stop - start, zlib.crc32(ids[4 * start:4 * stop])))
                    start, piece = stop, piece + 1
            columns = list(zip(*out)) if out else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                ["doc_id", "piece", "start", "length", "ids_crc32"])
    return run


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many of each length fill ``room`` best: subset sums as bits of an integer.

    Long pieces are tried first, so short ones, which fit anywhere, last longer.
    """
    reached, steps, mask = 1, [], (1 << (room + 1)) - 1
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left = min(counts[length], room // length)
        size = 1
        while left:  # any number up to `left`, as a sum of doubling amounts
            amount = min(size, left)
            steps.append((length, amount, reached))
            reached |= (reached << length * amount) & mask
            left, size = left - amount, size * 2
        if reached >> room & 1:
            break
    total, used = reached.bit_length() - 1, {}
    for length, amount, before in reversed(steps):
        if not before >> total & 1:
            used[length] = used.get(length, 0) + amount
            total -= length * amount
    return used


def plan_sequences(counts: dict[int, int], most: int) -> list[tuple[int, int, int, int, int]]:
    """Places for all pieces: (length, first rank, times, first sequence, offset) rows.

    The pieces of a length with ranks first .. first + times - 1 lie at
    ``offset`` of the sequences from ``first sequence`` on, one in each.
    """
    left = {length: n for length, n in counts.items() if n}
    ranks, sequence, plan = dict.fromkeys(left, 0), 0, []
    while left:
        longest = max(left)
        rest = left | {longest: left[longest] - 1}
        used = fullest({k: n for k, n in rest.items() if n}, most - longest)
        used[longest] = used.get(longest, 0) + 1
        times = min(left[length] // n for length, n in used.items())
        offset = 0
        for length, n in sorted(used.items(), reverse=True):
            for _ in range(n):
                plan.append((length, ranks[length], times, sequence, offset))
                ranks[length] += times
                offset += length
            left[length] -= n * times
            if not left[length]:
                del left[length]
        sequence += times
    return plan


def pack_documents(docs: DataFrame, tokenizer: str, most: int = SEQUENCE_TOKENS,
                   end_id: int = 0) -> DataFrame:
    """Return each piece of each row of ``docs`` and its place in a sequence.

    ``docs`` needs doc_id and text; other columns are ignored.  A document is
    its token ids, then ``end_id``; a null or empty text is ``end_id`` alone.
    Only documents longer than ``most`` are cut, into pieces of ``most`` tokens
    after a first one that may be shorter.  Returns doc_id, piece, start,
    length, ids_crc32, sequence_id and offset.  Repeated rows are packed as
    often as they stand there.  An empty table gives an empty result.
    """
    cut = materialise(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                      .mapInArrow(_cut(tokenizer, most, end_id), _PIECES)
                      .withColumn("_part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(1024)).cast("int")))
    shares = cut.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = shares.withColumn("_skip", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    within = Window.partitionBy("length", "_part").orderBy("doc_id", "piece")
    ranked = (cut.withColumn("_row", F.row_number().over(within) - 1).join(offsets, ["length", "_part"])
              .withColumn("_rank", F.col("_skip") + F.col("_row")))
    counts = {r["length"]: r["n"] for r in  # at most one row for each length up to `most`
              cut.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    plan = docs.sparkSession.createDataFrame(
        plan_sequences(counts, most), "length long, _first long, _times long, _sequence long, offset long")
    places = plan.groupBy("length").agg(F.sort_array(F.collect_list(
        F.struct("_first", "_times", "_sequence", "offset"))).alias("_places"))
    place = F.expr("filter(_places, p -> _rank >= p._first and _rank < p._first + p._times)[0]")
    return (ranked.join(F.broadcast(places), "length").withColumn("_place", place)
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    (F.col("_place._sequence") + F.col("_rank") - F.col("_place._first")).alias("sequence_id"),
                    F.col("_place.offset").alias("offset")))


def tokenizer_path(folder: str | None = None) -> str:
    """The byte-level vocabulary in a folder, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents_job(spark: SparkSession, source: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return pack_documents(read_table(spark, source, "documents"), tokenizer_path())
