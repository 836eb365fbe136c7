"""Encode texts with a SentencePiece vocabulary of merge type, and decode them again.

A text starts as single characters.  An agenda holds every pair of neighbours
that the vocabulary knows as one piece, best score first and, of equal scores,
leftmost first; the first pair is joined and its new neighbours are put on the
agenda, until it is empty.  Characters without a piece become their bytes.

No piece reaches over the start of a word, so each distinct word is encoded
once.  The new words of an Arrow batch are encoded together, each with its own
part of one agenda, and checked against the sentencepiece library.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylens.llm.tables import read_table

#: Words whose ids a worker remembers before it starts anew, and their greatest length.
KNOWN_WORDS, KNOWN_LENGTH = 200_000, 32
#: Characters of the texts that are handled together; a longer text is handled alone.
CHUNK_CHARS = 1 << 20

_SPACE = "▁"  # how pieces write a space
_WORD = re.compile(f"{_SPACE}*[^{_SPACE}]+|{_SPACE}+")
_NEVER = np.iinfo(np.int64).max


class Pieces:
    """A vocabulary file's pieces with their scores, and the library's own model."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.library = model = SentencePieceProcessor(model_file=path)
        special = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
        self.size = model.vocab_size()
        self.id = {model.id_to_piece(i): i for i in range(self.size) if not any(f(i) for f in special)}
        self.cost = {piece: -model.get_score(i) for piece, i in self.id.items()}
        self.byte = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not model.is_byte(self.byte[0]) or any(re.search(f"[^{_SPACE}]{_SPACE}", piece) for piece in self.id):
            raise ValueError("the vocabulary must have byte pieces, and none that reaches over the start of a word")
        self.known: dict[str, bytes] = {}
        self._index_pairs()

    def _number(self, symbol: str) -> int | None:
        """A piece's id; characters without a piece are numbered after all pieces."""
        return self.id.get(symbol, self.size + ord(symbol) if len(symbol) == 1 else None)

    def _index_pairs(self) -> None:
        """Every way to join two symbols into a piece: sorted keys, and its place on the agenda above the piece."""
        order = {cost: i for i, cost in enumerate(sorted(set(self.cost.values())))}
        pairs = [(left << 32 | right, order[self.cost[piece]] << 32 | i)
                 for piece, i in self.id.items() for at in range(1, len(piece))
                 if (left := self._number(piece[:at])) is not None and (right := self._number(piece[at:])) is not None]
        self.pair, self.place = np.array(sorted(pairs), np.int64).T.copy()
        self.character = np.arange(0x110000, dtype=np.int64) + self.size
        for piece, i in self.id.items():
            if len(piece) == 1:
                self.character[ord(piece)] = i

    def _places(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Place on the agenda and piece of each pair; pairs that do not join have none."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.pair, key), len(self.pair) - 1)
        return np.where(self.pair[at] == key, self.place[at], _NEVER)

    def word_ids(self, words: list[str]) -> list[bytes]:
        """The ids of each word; every round joins the first pair of each word's agenda."""
        done = [b""] * len(words)
        symbol = self.character[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        number, sizes = np.arange(len(words)), np.array([len(word) for word in words], np.int64)
        agenda = self._places(symbol, np.append(symbol[1:], 0))
        agenda[np.cumsum(sizes) - 1] = _NEVER  # a word's last symbol has no neighbour
        while len(number):
            starts = np.cumsum(sizes) - sizes
            best = np.minimum.reduceat(agenda, starts)
            over = best == _NEVER
            if over.any():
                keep = np.repeat(~over, sizes)
                for i, ids in zip(number[over].tolist(), self._packed(symbol[~keep], sizes[over])):
                    done[i] = ids
                symbol, agenda = symbol[keep], agenda[keep]
                number, sizes, best = number[~over], sizes[~over], best[~over]
                if not len(number):
                    break
                starts = np.cumsum(sizes) - sizes
            found = np.flatnonzero(agenda == np.repeat(best, sizes))
            at = found[np.searchsorted(found, starts)]  # the leftmost in each word
            last = at + 2 == starts + sizes
            keep = np.ones(len(symbol), bool)
            keep[at + 1] = False
            symbol[at] = best & 0xFFFFFFFF
            symbol, agenda, sizes = symbol[keep], agenda[keep], sizes - 1
            at -= np.arange(len(at))  # one symbol is gone from each word before
            agenda[at] = np.where(last, _NEVER, self._places(symbol[at], symbol[np.minimum(at + 1, len(symbol) - 1)]))
            left = at[at > np.cumsum(sizes) - sizes]
            agenda[left - 1] = self._places(symbol[left - 1], symbol[left])
        return done

    def run_ids(self, text: str) -> bytes:
        """The same for one long run of characters: a heap keeps the work near its length."""
        symbols, end, cost = list(text), len(text), self.cost
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        agenda = [(cost[pair], at, pair) for at, pair in enumerate(map("".join, zip(text, text[1:]))) if pair in cost]
        heapify(agenda)
        while agenda:
            _, at, pair = heappop(agenda)
            beside = after[at]
            if beside == end or not symbols[at] or symbols[at] + symbols[beside] != pair:
                continue  # one of the two has been joined with another since
            symbols[at], symbols[beside] = pair, ""
            after[at] = following = after[beside]
            if following < end:
                before[following] = at
            for left, right in ((before[at], at), (at, following)):
                if left >= 0 and right < end and (new := symbols[left] + symbols[right]) in cost:
                    heappush(agenda, (cost[new], left, new))
        numbers = np.array([self._number(s) for s in symbols if s], np.int64)
        return self._packed(numbers, np.array([len(numbers)]))[0]

    def _packed(self, symbols: np.ndarray, sizes: np.ndarray) -> list[bytes]:
        """Each word's joined symbols as packed ids; characters without a piece become their bytes."""
        ends = 4 * np.cumsum(sizes)
        data = symbols.astype(np.int32).tobytes()
        words = [data[a:b] for a, b in zip((ends - 4 * sizes).tolist(), ends.tolist())]
        bare = np.flatnonzero(symbols >= self.size)
        for i in np.unique(np.searchsorted(ends, 4 * bare, "right")).tolist():
            words[i] = array("i", [x for s in array("i", words[i]) for x in (
                [s] if s < self.size else [self.byte[b] for b in chr(s - self.size).encode()])]).tobytes()
        return words

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as packed 32-bit integers, with the end id."""
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        cut = [_WORD.findall(self.library.normalize(text)) for text in texts]
        new = list({word for words in cut for word in words if word not in self.known})
        short = [word for word in new if len(word) <= KNOWN_LENGTH]
        long = {word: self.run_ids(word) for word in new if len(word) > KNOWN_LENGTH}
        ids = dict(zip(short, self.word_ids(short)))
        self._check(ids | long)
        self.known |= ids
        known = self.known | long if long else self.known
        end = np.array([self.library.eos_id()], np.int32).tobytes()
        return [b"".join([known[word] for word in words]) + end for words in cut]

    def _check(self, ids: dict[str, bytes]) -> None:
        """The library puts a space before each text, as each word has already; it skips a text that is only that."""
        words = [word for word in ids if word != _SPACE]
        right = self.library.encode([word[1:].replace(_SPACE, " ") for word in words])
        if ([len(ids[word]) for word in words] != [4 * len(x) for x in right]
                or b"".join([ids[word] for word in words]) != array("i", chain.from_iterable(right)).tobytes()):
            raise ValueError("the library encodes some words differently: the vocabulary is not of merge type")


@lru_cache(maxsize=1)
def load_pieces(path: str) -> Pieces:
    return Pieces(path)


def _chunks(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """(first row, texts) of consecutive rows, by characters; null is empty."""
    first, chars, held = 0, 0, []
    for at, text in enumerate(texts):
        held.append(text.as_py() or "")
        chars += len(held[-1])
        if chars >= CHUNK_CHARS or at == len(texts) - 1:
            yield first, held
            first, chars, held = at + 1, 0, []


def _encode(path: str):
    def run(batches):
        pieces = load_pieces(path)
        for batch in batches:
            for first, texts in _chunks(batch["text"]):
                ids = [np.frombuffer(packed, np.int32) for packed in pieces.encode(texts)]
                yield pa.RecordBatch.from_arrays(
                    [batch["row"].slice(first, len(texts)), pa.array(ids, pa.list_(pa.int32())),
                     pa.array(pieces.library.decode([i.tolist() for i in ids]), pa.string())], ["row", "ids", "decoded"])
    return run


def encode_texts(docs: DataFrame, model: str, carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Return the columns ``carry`` of each row of ``docs``, with ``ids`` and ``decoded``.

    ``docs`` needs ``text`` and the carried columns; others are ignored, whatever
    their names.  ``ids`` are the whole text's piece ids and the end id, and
    ``decoded`` is the text that they stand for.  A null or empty text has the
    end id alone.  Repeated rows come back as often; an empty table gives an
    empty result.  ``model`` is a vocabulary file that every executor can open.
    """
    rows = docs.select(F.struct(*carry).alias("row"), "text")
    kind = rows.schema["row"].dataType.simpleString()
    out = rows.mapInArrow(_encode(model), f"row {kind}, ids array<int>, decoded string")
    return out.select("row.*", "ids", "decoded")


def model_path(folder: str | None = None) -> str:
    """The merge-type vocabulary in a folder, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents_job(spark: SparkSession, source: str) -> DataFrame:
    """All documents encoded and decoded again: token counts, and digests of ids and texts."""
    encoded = encode_texts(read_table(spark, source, "documents"), model_path())
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
