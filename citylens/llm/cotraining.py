"""Judge documents by co-training a text classifier and a metadata classifier.

One view sees a document's words and word endings, the other its language,
source and layout.  Each is a logistic model over present features.  In every
round, each view labels documents nobody has labelled, and those it is sure of
are taught to the other view.  At the end both views are calibrated on labelled
documents that neither was trained on, and their combined logits give the
score.  The same is done for two targets: low quality and toxicity.

The models are fitted on a bounded sample; every document is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from citylens.llm.tables import read_table
from citylens.llm.words import mix, word_chunks

#: Labelled documents to fit on, and unlabelled ones to exchange labels for.
LABELLED = 8_000
UNLABELLED = 8_000
ROUNDS = 3
#: Features of a view that a model may use.
CHOSEN = 1_024
SURE = 0.98
TARGETS = ("poor", "toxic")

_BITS = 20
_LEVELS = (0.02, 0.1, 0.3)
_META = ("lang", "source", "n_chars")


def _bucket(x: np.ndarray, salt: int) -> np.ndarray:
    return (mix(x.astype(np.uint64) + np.uint64(salt << 40)) & np.uint64((1 << _BITS) - 1)).astype(np.int64)


def _named(column: pa.Array, salt: int) -> np.ndarray:
    """A feature for each row's value; null is a value too."""
    coded = column.cast(pa.string()).fill_null("\0").dictionary_encode()
    names = [int.from_bytes(blake2b(s.encode(), digest_size=8).digest(), "big") for s in coded.dictionary.to_pylist()]
    return _bucket(np.asarray(names, np.uint64), salt)[np.asarray(coded.indices)]


def _features(batch: pa.RecordBatch) -> Iterator[tuple[int, int, list[tuple[np.ndarray, np.ndarray]]]]:
    """(first row, rows, [(row, feature) of either view]); features may repeat."""
    known = {c: batch[c] for c in _META if c in batch.schema.names}
    for first, words in word_chunks(batch["text"]):
        n = len(words.bounds) - 1
        counts = np.maximum(words.counts(), 1)
        last = words.data[words.end - 1].astype(np.int64)
        ending = np.where(words.end - words.start > 1, words.data[np.maximum(words.end - 2, 0)], 0).astype(np.int64) * 256 + last
        pairs, times = np.unique(words.row * 65536 + ending, return_counts=True)
        share = times / counts[pairs >> 16]
        text = [(words.row, _bucket(words.hash, 1))]
        text += [(pairs[share > level] >> 16, _bucket(pairs[share > level] & 65535, 2 + i))
                 for i, level in enumerate(_LEVELS)]
        lines = np.add.reduceat(np.append(words.data == 10, False), np.minimum(words.bounds[:-1], len(words.data)),
                                dtype=np.int64) if len(words.data) else np.zeros(n, np.int64)
        lines[words.bounds[1:] == words.bounds[:-1]] = 0
        rows = np.arange(n)
        meta = [(rows, _bucket(np.log2(counts).astype(np.int64), 11)), (rows, _bucket(np.log2(lines + 1).astype(np.int64), 12)),
                (rows, _bucket(np.log2(counts / (lines + 1) + 1).astype(np.int64), 13))]
        for salt, (name, column) in enumerate(known.items(), 14):
            column = column.slice(first, n)
            if name == "n_chars":
                size = np.asarray(column.cast(pa.float64()).fill_null(0.0))
                meta.append((rows, _bucket(np.log2(np.maximum(size, 0) + 1).astype(np.int64), salt)))
            else:
                meta.append((rows, _named(column, salt)))
        yield first, n, [tuple(map(np.concatenate, zip(*view))) for view in (text, meta)]


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct features of each row, for the sample."""
    for batch in batches:
        for first, n, views in _features(batch):
            out = {c: batch[c].slice(first, n) for c in TARGETS}
            for name, (rows, features) in zip(("text_view", "meta_view"), views):
                keys = np.unique(rows << _BITS | features)
                bounds = np.searchsorted(keys, np.arange(n + 1) << _BITS).astype(np.int32)
                out[name] = pa.ListArray.from_arrays(bounds, (keys & ((1 << _BITS) - 1)).astype(np.int32))
            yield pa.RecordBatch.from_pydict(out)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float, steps: int = 150) -> np.ndarray:
    """Weights, the last for a constant, by gradient steps with momentum.

    ``x`` may hold flags of one byte each; only a block at a time is widened.
    """
    kind = np.float32 if x.dtype == bool else x.dtype
    blocks = [slice(a, a + 2048) for a in range(0, len(x), 2048)]
    square = float(np.count_nonzero(x)) if x.dtype == bool else float(np.einsum("ij,ij->", x, x))
    y, rate = y.astype(kind), 4 / (1 + square / max(1, len(x)))
    w, speed = np.zeros(x.shape[1] + 1, kind), np.zeros(x.shape[1] + 1, kind)
    for _ in range(steps):
        slope = np.append(penalty * len(y) * w[:-1], 0)
        for block in blocks:
            part = x[block].astype(kind, copy=False)
            off = _sigmoid(part @ w[:-1] + w[-1]) - y[block]
            slope += np.append(off @ part, off.sum())
        speed = 0.9 * speed - rate * slope.astype(kind) / max(1, len(y))
        w = w + speed
    return w


def _counted(features: np.ndarray) -> np.ndarray:
    """How often each bucket occurs; counting widens the numbers, so a part at a time."""
    counts = np.zeros(1 << _BITS, np.int32)
    for a in range(0, len(features), 1 << 19):
        counts += np.bincount(features[a:a + (1 << 19)], minlength=1 << _BITS).astype(np.int32)
    return counts


@dataclass
class _View:
    """The features of sampled documents as sorted (document, feature) pairs."""

    rows: np.ndarray
    features: np.ndarray
    n: int

    def fit(self, at: np.ndarray, y: np.ndarray) -> np.ndarray:
        """A weight for each feature bucket, then the constant."""
        label = np.full(self.n, -1, np.int8)
        label[at] = y
        seen = label[self.rows]
        size = 1 << _BITS
        yes, no = (_counted(self.features[seen == v]) for v in (1, 0))
        common = np.flatnonzero(yes + no >= 3)
        yes, no = yes[common], no[common]
        n_yes, n_no = max(1, int(y.sum())), max(1, int((1 - y).sum()))
        both = (yes + no + 1) / (n_yes + n_no + 2)
        apart = np.abs(yes / n_yes - no / n_no) / np.sqrt(both * (1 - both).clip(1e-9) * (1 / n_yes + 1 / n_no))
        best = np.argsort(-apart, kind="stable")[:CHOSEN]
        chosen = np.sort(common[best[apart[best] > 3]])
        place = np.full(size, -1, np.int16)
        place[chosen] = np.arange(len(chosen))
        line = np.full(self.n, -1, np.int32)
        line[at] = np.arange(len(at))
        used = (place[self.features] >= 0) & (seen >= 0)
        grid = np.zeros((len(at), len(chosen)), bool)
        grid[line[self.rows[used]], place[self.features[used]]] = True
        w = _logistic(grid, y, 1e-4)
        weights = np.zeros(size + 1, np.float32)
        weights[chosen], weights[-1] = w[:-1], w[-1]
        return weights

    def logits(self, weights: np.ndarray) -> np.ndarray:
        used = np.flatnonzero(weights[self.features])  # few features have a weight
        return np.bincount(self.rows[used], weights[self.features[used]], self.n) + weights[-1]


def _view(lists: pa.ChunkedArray) -> _View:
    sizes = np.concatenate([np.zeros(0, np.int64), *(np.asarray(c.value_lengths()) for c in lists.chunks)])
    flat = np.concatenate([np.zeros(0, np.int32), *(np.asarray(c.flatten()) for c in lists.chunks)])
    return _View(np.repeat(np.arange(len(sizes), dtype=np.int32), sizes.astype(np.int64)), flat, len(sizes))


def co_train(views: list[_View], labels: np.ndarray, rounds: int = ROUNDS, sure: float = SURE) -> tuple:
    """Fit both views and their combination for labels 1, 0 and -1 (unknown).

    Returns (weights of each view, weights of the two logits and a constant).
    """
    known, pool = np.flatnonzero(labels >= 0), np.flatnonzero(labels < 0)
    held, taught = known[::4], np.delete(known, np.s_[::4])
    extra = [(pool[:0], pool[:0])] * 2
    for _ in range(rounds):
        lessons = [(np.append(taught, at), np.append(labels[taught], y)) for at, y in extra]
        weights = [v.fit(*lesson) for v, lesson in zip(views, lessons)]
        told = []
        for view, w, (_, y) in zip(views, weights, lessons):
            logits = view.logits(w)[pool]
            # A rare label makes its opposite likely for any document; only what a view sees there counts.
            share = (y.sum() + 1) / (len(y) + 2)
            evidence = logits - np.log(share / (1 - share))
            yes, no = (np.minimum(sign * logits, sign * evidence) > np.log(sure / (1 - sure)) for sign in (1, -1))
            told.append((pool[yes | no], yes[yes | no].astype(labels.dtype)))
        extra = told[::-1]  # each view learns what the other is sure of
    logits = np.stack([v.logits(w)[held] for v, w in zip(views, weights)], axis=1).clip(-15, 15)
    return weights, _logistic(logits, labels[held].astype(float), 1e-3, 500)


def fit_quality(docs: DataFrame, labels: DataFrame, labelled: int = LABELLED,
                unlabelled: int = UNLABELLED) -> list[tuple]:
    """Models of both targets, fitted on at most ``labelled`` + ``unlabelled`` documents.

    The sample and its order are the same for the same ids, however the table is
    stored.  ``labels`` has doc_id, quality (0: poor) and toxic (1: toxic); null
    labels are unknown.
    """
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(
        (1 - F.min("quality")).cast("int").alias("poor"), F.max("toxic").cast("int").alias("toxic"))
    ids = docs.select("doc_id").join(marks, "doc_id", "left").withColumn("_order", F.xxhash64("doc_id"))
    known = F.coalesce("poor", "toxic").isNotNull()
    chosen = (ids.where(known).orderBy("_order", "doc_id").limit(labelled)
              .union(ids.where(~known).orderBy("_order", "doc_id").limit(unlabelled)).drop("_order").distinct())
    columns = ["text", *(c for c in _META if c in docs.columns)]
    sample = (docs.select("doc_id", *columns).join(F.broadcast(chosen), "doc_id")  # bounded by the sample's size
              .orderBy(F.xxhash64("doc_id"), "doc_id", F.xxhash64("text")).select(*columns, *TARGETS)
              .mapInArrow(_listed, "poor int, toxic int, text_view array<int>, meta_view array<int>").toArrow())
    views = [_view(sample[name]) for name in ("text_view", "meta_view")]
    labels_of = {target: np.asarray(sample[target].fill_null(-1)).astype(np.int64) for target in TARGETS}
    del sample
    models = [co_train(views, labels_of[target]) for target in TARGETS]
    del views
    pa.default_memory_pool().release_unused()  # the driver has little memory to spare
    return models


def _scores(batch: pa.RecordBatch, models: list[tuple]) -> np.ndarray:
    """Probabilities of both targets for each row."""
    out = np.zeros((len(TARGETS), batch.num_rows))
    for first, n, views in _features(batch):
        for t, (weights, combined) in enumerate(models):
            logits = []
            for (rows, features), w in zip(views, weights):
                used = w[features] != 0
                keys = np.unique(rows[used] << _BITS | features[used])
                logits.append(np.bincount(keys >> _BITS, w[keys & ((1 << _BITS) - 1)], n) + w[-1])
            both = np.stack(logits, axis=1).clip(-15, 15)
            out[t, first:first + n] = _sigmoid(both @ combined[:-1] + combined[-1])
    return out


def _sparse(models: list[tuple]) -> list[tuple]:
    """Models small enough to travel with each task."""
    return [([(np.flatnonzero(w), w[np.flatnonzero(w)]) for w in weights], combined) for weights, combined in models]


def _dense(models: list[tuple]) -> list[tuple]:
    def grid(at, values):
        w = np.zeros((1 << _BITS) + 1, np.float32)
        w[at] = values
        return w
    return [([grid(*w) for w in weights], combined) for weights, combined in models]


def score_quality(docs: DataFrame, models: list[tuple]) -> DataFrame:
    """Return (doc_id, quality, toxicity, keep) for each row of ``docs``.

    ``quality`` and ``toxicity`` are probabilities; ``keep`` is true for
    documents that are likelier good than poor and likelier harmless than
    toxic.  ``docs`` needs doc_id and text; lang, source and n_chars are used if
    present, others ignored.  A null text counts as empty.
    """
    small = _sparse(models)

    def run(batches):
        full = _dense(small)
        for batch in batches:
            poor, toxic = _scores(batch, full)
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "quality": 1 - poor, "toxicity": toxic,
                                              "keep": (poor < 0.5) & (toxic < 0.5)})

    columns = ["text", *(c for c in _META if c in docs.columns)]
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), *columns).mapInArrow(
        run, "doc_id long, quality double, toxicity double, keep boolean")


def with_quality(docs: DataFrame, models: list[tuple], name: str = "weight") -> DataFrame:
    """Add or replace column ``name``: the probability, in thousandths, that a document is not of low quality."""
    small, docs = _sparse(models), docs.drop(name)

    def run(batches):
        full = _dense(small)
        for batch in batches:
            good = np.round(1 - _scores(batch, full)[0], 3)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(good)], [*batch.schema.names, name])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(name, DoubleType())]))


def keep_good(docs: DataFrame, models: list[tuple]) -> DataFrame:
    """The rows of ``docs`` that ``score_quality`` keeps, with all their columns."""
    small = _sparse(models)

    def run(batches):
        full = _dense(small)
        for batch in batches:
            poor, toxic = _scores(batch, full)
            yield batch.filter(pa.array((poor < 0.5) & (toxic < 0.5)))

    return docs.mapInArrow(run, docs.schema)


def document_quality_job(spark: SparkSession, source: str) -> DataFrame:
    """Quality and toxicity of every document."""
    docs = read_table(spark, source, "documents")
    return score_quality(docs, fit_quality(docs, read_table(spark, source, "labels")))
