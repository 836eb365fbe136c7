"""Remove passages that an earlier document already holds.

A window is ``window`` consecutive words of one document.  A document loses
every word covered by a window whose word sequence also starts in a document
with a smaller id; the first document that holds a passage keeps it.  The work
is split over shards, equal parts of the documents by hash of the id:

1. Phrases.  Of all ``phrase`` word runs in a window, the one with the least
   hash stands for the window, so equal windows pick equal phrases wherever
   they stand.  A phrase picked in two or more documents is confirmed as
   recurring.
2. Automata.  Every shard compiles the confirmed phrases that occur in it into
   an Aho-Corasick automaton and streams its documents through it.  That finds
   each occurrence, and so each window that can recur.
3. Windows.  These windows are compared across shards by 96-bit hash, with at
   most one row for each window and shard however many copies there are.
4. Removal.  Each shard's documents lose the words of windows first seen in an
   earlier document.

No step compares documents in pairs, and an automaton's size follows its
shard's text, not the corpus.
"""

from __future__ import annotations

from collections.abc import Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citylens.llm.tables import read_table
from citylens.llm.words import Words, to_long, word_chunks

#: Documents of one shard, on average.
SHARD_DOCS = 2048

_PHRASES = "phrase long, shard int, doc_id long, place int"
_WINDOWS = "h1 long, h2 int, shard int, first_doc long, last_doc long"
_KEPT = "doc_id long, n_words long, n_removed long, kept_text string"


def _picked(words: Words, window: int, phrase: int) -> tuple[np.ndarray, np.ndarray]:
    """Word index and hash of each phrase with the least hash of some window."""
    full = words.run_starts(window)
    if not len(full):
        return full, np.zeros(0, np.uint64)
    starts = np.arange(len(words.row) - phrase + 1)
    hashes = words.run_hashes(starts, phrase)
    best, width, wanted = starts, 1, window - phrase + 1
    while width < wanted:  # the least of twice as many neighbours each time; ties go right
        step = min(width, wanted - width)
        left, right = best[:-step], best[step:]
        best = np.where(hashes[right] <= hashes[left], right, left)
        width += step
    places = np.unique(best[full])
    return places, hashes[places]


def _emit_phrases(window: int, phrase: int):
    def run(batches):
        for batch in batches:
            ids = np.asarray(batch["doc_id"])
            shards = np.asarray(batch["shard"])
            for first, words in word_chunks(batch["text"]):
                places, hashes = _picked(words, window, phrase)
                hashes, keep = np.unique(np.stack(
                    [hashes, (words.row[places] + first).astype(np.uint64)]), axis=1,
                    return_index=True) if len(places) else (np.zeros((2, 0), np.uint64), places)
                places = places[keep]
                rows = words.row[places]
                begin = np.searchsorted(words.row, rows)
                yield pa.RecordBatch.from_pydict({
                    "phrase": to_long(np.ascontiguousarray(hashes[0])),
                    "shard": shards[first + rows].astype(np.int32), "doc_id": ids[first + rows],
                    "place": (places - begin).astype(np.int32)})
    return run


def _plain(text: str | None) -> str:
    """The words between single spaces, with one at either end."""
    return (b" " + b" ".join((text or "").encode().split()) + b" ").decode()


def _automaton(texts: dict[int, set[str]], phrases: pa.Table, phrase: int):
    """All given phrases, each read from a document known to hold it.

    Where several texts have the document's id, the same place is read in each;
    a phrase too many only gives more windows to compare.
    """
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    order = np.argsort(np.asarray(phrases["doc_id"]), kind="stable")
    ids = np.asarray(phrases["doc_id"])[order].tolist()
    places = np.asarray(phrases["place"])[order].tolist()
    held, words = None, []
    for doc, place in zip(ids, places):
        if doc != held:
            held, words = doc, [text.split(" ")[1:-1] for text in texts[doc]]
        for own in words:
            if place + phrase <= len(own):
                automaton.add_word(" " + " ".join(own[place:place + phrase]) + " ")
    automaton.make_automaton()
    return automaton


def _found_starts(automaton, text: str, n_words: int, window: int, phrase: int) -> np.ndarray:
    """Starts of the windows of a document that contain any of the phrases."""
    ends = np.fromiter((end for end, _ in automaton.iter(text)), np.int64)
    if not len(ends) or n_words < window:
        return np.zeros(0, np.int64)
    spaces = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), np.uint32) == 32)
    places = np.searchsorted(spaces, ends) - phrase
    change = np.zeros(n_words + 2, np.int32)
    np.add.at(change, np.maximum(0, places + phrase - window), 1)
    np.add.at(change, places + 1, -1)
    return np.flatnonzero(np.cumsum(change)[:n_words - window + 1] > 0)


def _window_hashes(words: Words, starts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """64 and 32 bits of each window's hash."""
    return (to_long(words.run_hashes(starts, window, 0)),
            (to_long(words.run_hashes(starts, window, 1)) >> 32).astype(np.int32))


def _locate(window: int, phrase: int):
    def run(docs: pa.Table, phrases: pa.Table) -> pa.Table:
        out = []
        if phrases.num_rows and docs.num_rows:
            wanted = set(np.unique(np.asarray(phrases["doc_id"])).tolist())
            ids = np.asarray(docs["doc_id"])
            plain = {i: _plain(docs["text"][i].as_py()) for i, d in enumerate(ids.tolist()) if d in wanted}
            texts = {}
            for i, text in plain.items():
                texts.setdefault(int(ids[i]), set()).add(text)
            automaton = _automaton(texts, phrases, phrase)
            for first, words in word_chunks(docs["text"]):
                begin = np.searchsorted(words.row, np.arange(len(words.bounds)))
                starts = [begin[r] + _found_starts(
                    automaton, plain.get(first + r) or _plain(docs["text"][first + r].as_py()),
                    int(begin[r + 1] - begin[r]), window, phrase)
                    for r in range(len(words.bounds) - 1) if begin[r + 1] - begin[r] >= window]
                if starts and len(starts := np.concatenate(starts)):
                    out.append((*_window_hashes(words, starts, window), ids[first + words.row[starts]]))
        h1, h2, doc = map(np.concatenate, zip(*out)) if out else (np.zeros(0, t) for t in "qiq")
        order = np.lexsort((doc, h2, h1))
        h1, h2, doc = h1[order], h2[order], doc[order]
        new = np.ones(len(h1), bool)
        new[1:] = (h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1])
        at = np.flatnonzero(new)
        last = np.append(at[1:], len(h1)) - 1
        shard = phrases["shard"][0].as_py() if phrases.num_rows else 0
        return pa.table({"h1": h1[at], "h2": h2[at],
                         "shard": pa.array(np.full(len(at), shard, np.int32)),
                         "first_doc": doc[at], "last_doc": doc[last] if len(at) else doc})
    return run


def _remove(window: int):
    def run(docs: pa.Table, seen: pa.Table) -> pa.Table:
        h1, h2 = np.asarray(seen["h1"]), np.asarray(seen["h2"])
        first_doc = np.asarray(seen["first_doc"])
        order = np.lexsort((h2, h1))
        h1, h2, first_doc = h1[order], h2[order], first_doc[order]
        ids = np.asarray(docs["doc_id"])
        n_words, n_removed, kept = [], [], []
        for first, words in word_chunks(docs["text"]):
            gone = np.zeros(len(words.row) + 1, np.int32)
            starts = words.run_starts(window)
            if len(h1) and len(starts):
                a, b = _window_hashes(words, starts, window)
                at = np.searchsorted(h1, a)
                hit = np.flatnonzero((at < len(h1)) & (h1[np.minimum(at, len(h1) - 1)] == a))
                starts, at, a, b = starts[hit], at[hit], a[hit], b[hit]
                while len(at):  # once, unless two windows share their first 64 bits
                    right = h2[at] == b
                    covered = starts[right & (first_doc[at] < ids[first + words.row[starts]])]
                    np.add.at(gone, covered, 1)
                    np.add.at(gone, covered + window, -1)
                    more = ~right & (at + 1 < len(h1))
                    starts, at, a, b = starts[more], at[more] + 1, a[more], b[more]
                    same = h1[at] == a
                    starts, at, a, b = starts[same], at[same], a[same], b[same]
            drop = np.cumsum(gone[:-1]) > 0
            n_words.append(words.counts())
            n_removed.append(np.bincount(words.row[drop], minlength=len(words.bounds) - 1))
            kept.append(_without(words, drop))
        return pa.table({
            "doc_id": ids, "n_words": np.concatenate(n_words).astype(np.int64),
            "n_removed": np.concatenate(n_removed).astype(np.int64),
            "kept_text": pa.concat_arrays(kept).cast(pa.string()), "row": docs["row"]})
    return run


def _without(words: Words, drop: np.ndarray) -> pa.Array:
    """The rows' texts without the dropped words and the white space after each."""
    size = len(words.data)
    change = np.zeros(size + 1, np.int32)
    after = np.append(words.start[1:], size)
    row_end = words.bounds[words.row + 1]
    np.add.at(change, words.start[drop], 1)
    np.add.at(change, np.minimum(after, row_end)[drop], -1)
    keep = np.cumsum(change[:-1]) == 0
    bounds = np.concatenate([[0], np.cumsum(keep)])[words.bounds]
    return pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(words.data[keep]))


def remove_repeated_passages(docs: DataFrame, window: int = 50, phrase: int = 8,
                             shard_docs: int = SHARD_DOCS, carry: Sequence[str] = ()) -> DataFrame:
    """Return (doc_id, n_words, n_removed, kept_text, row) for each row of ``docs``.

    ``docs`` needs doc_id and text; of its other columns, those named in
    ``carry`` come back unchanged as fields of ``row``.  ``kept_text``
    is the text without its removed words, its other white space unchanged.  A
    null or empty text has no words and gives an empty text.  Texts shorter
    than the window keep all words.  Rows with equal ids count as one document,
    none earlier than the others, and keep their common passages.  Rows without
    an id are documents of their own, in the order of a hash of their text, after
    all ids below 2**62; equal ones count as one.  An empty table gives an empty
    result.
    """
    if phrase > window:
        raise ValueError("a phrase cannot be longer than the window")
    shards = max(1, -(-docs.count() // shard_docs))
    unnamed = F.xxhash64("text").bitwiseAND(F.lit((1 << 62) - 1)) + F.lit(1 << 62)
    carried = F.struct("doc_id", *carry).alias("row")
    key = F.coalesce(F.col("doc_id").cast("long"), unnamed)
    rows = docs.select(key.alias("doc_id"), "text", carried,
                       F.pmod(F.xxhash64(key), F.lit(shards)).cast("int").alias("shard"))
    holders = (rows.drop("row").mapInArrow(_emit_phrases(window, phrase), _PHRASES)
               .groupBy("phrase", "shard")
               .agg(F.min(F.struct("doc_id", "place")).alias("held"), F.max("doc_id").alias("last")))
    same_phrase = Window.partitionBy("phrase")
    recurring = (holders
                 .withColumn("_first", F.min("held.doc_id").over(same_phrase))
                 .withColumn("_last", F.max("last").over(same_phrase))
                 .where(F.col("_first") < F.col("_last"))
                 .select("phrase", "shard", "held.doc_id", "held.place"))
    by_shard = rows.groupBy("shard")
    windows = by_shard.cogroup(recurring.groupBy("shard")).applyInArrow(
        _locate(window, phrase), _WINDOWS)
    seen = (windows.withColumn("_first", F.min("first_doc").over(Window.partitionBy("h1", "h2")))
            .where(F.col("_first") < F.col("last_doc"))
            .select("shard", "h1", "h2", F.col("_first").alias("first_doc")))
    kept = by_shard.cogroup(seen.groupBy("shard")).applyInArrow(
        _remove(window), f"{_KEPT}, row {rows.schema['row'].dataType.simpleString()}")
    return kept.withColumn("doc_id", F.col("row.doc_id").cast("long"))


def first_passages_job(spark: SparkSession, source: str) -> DataFrame:
    """All documents without passages of 50 words that an earlier one holds.

    Returns doc_id, n_words, n_removed and the SHA-256 of the kept words joined
    by single spaces.
    """
    kept = remove_repeated_passages(read_table(spark, source, "documents"))
    plain = F.trim(F.regexp_replace("kept_text", "[\\x20\\x09-\\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(plain, 256).alias("kept_sha256"))
