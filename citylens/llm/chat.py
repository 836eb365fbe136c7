"""Format conversations with any chat template and find each turn's span.

The template is a black box: a function from messages to text.  It renders
successive prefixes of a conversation.  If each output begins with the one
before, the turn just added is what follows; if not, the template rewrites
history and no span of that conversation can be trusted.  Inside a turn, the
text lies between what the template writes before a reply and what it writes
after an empty one.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Template = Callable[[list[tuple[str, str]], bool], str]

_SPAN = pa.struct([("role", pa.string()), ("start", pa.int64()), ("stop", pa.int64())])
_FORMATTED = pa.schema([("conv_id", pa.int64()), ("formatted", pa.string()),
                        ("rewrites_history", pa.bool_()), ("spans", pa.list_(_SPAN))])


def escape(text: str) -> str:
    r"""Break control strings inside a text: ``<|`` becomes ``<\|``, ``<\|`` becomes ``<\\|``."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text) if "<" in text else text


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text) if "<" in text else text


def marked_turns(messages: list[tuple[str, str]], reply_next: bool = False) -> str:
    """Each turn between ``<|im_start|>role`` and ``<|im_end|>``, texts escaped.

    A line break in a role becomes a space.
    """
    out = [f"<|im_start|>{escape(role.replace(chr(10), ' '))}\n{escape(text)}<|im_end|>\n"
           for role, text in messages]
    return "".join(out) + ("<|im_start|>assistant\n" if reply_next else "")


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns that ``marked_turns`` has formatted."""
    found = re.findall(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", formatted, re.DOTALL)
    return [(unescape(role), unescape(text)) for role, text in found]


def turn_spans(messages: list[tuple[str, str]], template: Template,
               trained: str = "assistant") -> tuple[str, list[tuple[str, int, int]] | None]:
    """The formatted conversation and the span of each trained turn's text.

    The spans are None if the template rewrites history.
    """
    before, spans = template([], False), []
    for n, (role, _) in enumerate(messages, 1):
        after = template(messages[:n], False)
        if not after.startswith(before):
            return template(messages, False), None
        if role == trained:
            prompt = template(messages[:n - 1], True)
            empty = template([*messages[:n - 1], (role, "")], False)
            if not (after.startswith(prompt) and empty.startswith(prompt)):
                return template(messages, False), None
            spans.append((role, len(prompt), len(after) - (len(empty) - len(prompt))))
        before = after
    return before, spans


def _format(template: Template, trained: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for conv, turns in zip(batch["conv_id"], batch["turns"]):
                messages = [(t["role"] or "", t["text"] or "") for t in turns.as_py()]
                text, spans = turn_spans(messages, template, trained)
                yield pa.RecordBatch.from_pylist([{
                    "conv_id": conv.as_py(), "formatted": text, "rewrites_history": spans is None,
                    "spans": [{"role": r, "start": a, "stop": b} for r, a, b in spans or ()]}], _FORMATTED)
    return run


def format_conversations(turns: DataFrame, template: Template = marked_turns,
                         trained: str = "assistant") -> DataFrame:
    """Return (conv_id, formatted, rewrites_history, spans) per conversation.

    ``turns`` needs conv_id, turn, role and text; other columns are ignored.
    ``spans`` are code point ranges of the trained turns' texts in
    ``formatted``, empty where the template rewrites history.  Turns of equal
    number stand in the order of role and text; those without a number come
    first.  Null roles and texts are empty.  Rows without a conversation id
    form one conversation.  An empty table gives an empty result.  A formatted
    conversation is one text, so its turns meet in one row.
    """
    whole = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    return whole.mapInArrow(_format(template, trained),
                            "conv_id long, formatted string, rewrites_history boolean, "
                            "spans array<struct<role:string,start:long,stop:long>>")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import hashlib

    for batch in batches:
        rows = []
        for conv, text, spans in zip(batch["conv_id"], batch["formatted"], batch["spans"]):
            text = text.as_py()
            turns = parse_turns(text)
            loss = "".join(unescape(text[s["start"]:s["stop"]]) for s in spans.as_py())
            whole = "".join(f"{role}\n{said}\n" for role, said in turns)
            rows.append({"conv_id": conv.as_py(), "n_turns": len(turns),
                         "turns_sha256": hashlib.sha256(whole.encode()).hexdigest(), "loss_chars": len(loss),
                         "loss_sha256": hashlib.sha256(loss.encode()).hexdigest(), "formatted_chars": len(text)})
        yield pa.RecordBatch.from_pylist(rows, pa.schema([
            ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
            ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What formatted conversations hold, read back from their text and spans.

    Returns conv_id, n_turns, turns_sha256 (role, line feed, text, line feed
    per turn), loss_chars, loss_sha256 (all trained texts, nothing between) and
    formatted_chars.  For texts of ``marked_turns``.
    """
    return formatted.mapInArrow(_digest, "conv_id long, n_turns long, turns_sha256 string, "
                                         "loss_chars long, loss_sha256 string, formatted_chars long")
