"""Recognise licences by the sentences that state them.

A text is normalised: lower case, only letters and digits, with marks where
lines and sentences end.  Two kinds of statements are looked up in it.  Known
sentences of licence texts and standard notices are found wherever they stand.
Short statements ("This library is released under the MIT License") have to be
a sentence or line of their own; whatever they speak of, only the licence's name
counts.  Both may be wrapped at any width and stand behind comment marks.

The identifiers found, in reading order, are matched against rules: sequences of
identifiers that name a licence.  Rules apply in order, and a sentence that one
rule has used is not used again, so a full licence header does not also count
as its short form.  Only built-in Spark functions run.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citylens.llm.tables import read_table

#: GNU licences: identifier, licence, kind, version, and the date in the title of its text.
_GNU = (
    ("agpl3", "AGPL-3.0", "affero ", "3", "19 november 2007"),
    ("lgpl3", "LGPL-3.0", "lesser ", "3", "29 june 2007"),
    ("lgpl21", "LGPL-2.1", "lesser ", "2 1", "february 1999"),
    ("lgpl2", "LGPL-2.0", "library ", "2", "june 1991"),
    ("gpl3", "GPL-3.0", "", "3", "29 june 2007"),
    ("gpl2", "GPL-2.0", "", "2", "june 1991"),
)
#: Creative Commons licences: how their names are written, and their versions with the edition each is named after.
_COMMONS = {
    "cc-by-nc-sa": ("attribution noncommercial sharealike", "attribution noncommercial share alike"),
    "cc-by-nc-nd": ("attribution noncommercial noderivatives", "attribution noncommercial noderivs"),
    "cc-by-nc": ("attribution noncommercial",),
    "cc-by-sa": ("attribution sharealike", "attribution share alike"),
    "cc-by-nd": ("attribution noderivatives", "attribution noderivs"),
    "cc-by": ("attribution",),
}
_EDITIONS = {"4.0": "international", "3.0": "unported", "2.5": "generic", "2.0": "generic", "1.0": "generic"}
#: Dates in the titles of the GNU Free Documentation License.
_DOCUMENTATION = {"1.3": "3 november 2008", "1.2": "november 2002", "1.1": "march 2000"}
_LATER = (" or later", " or any later version", " or at your option any later version", " or later version")


def _gnu_sentences() -> dict[str, str]:
    """Titles of the GNU licences and the notices that apply them."""
    out = {}
    by = "as published by the free software foundation"
    for key, _, kind, version, date in _GNU:
        full = f"gnu {kind}general public license"
        out[f"{full} version {version} {date}"] = f"{key}-text"
        numbers = (version, f"{version} 0") if len(version) == 1 else (version,)
        for n, either in product(numbers, ("", "either ")):
            for stated in (f"{full} {by} {either}version {n} of the license", f"{full} {by} {either}version {n}",
                           f"{full} version {n} {by}", f"version {n} of the {full} {by}"):
                out[stated] = f"{key}-short"
                out |= {stated + later: f"{key}-later" for later in _LATER}
    return out


def _gnu_names() -> dict[str, str]:
    out = {}
    for key, name, kind, version, _ in _GNU:
        short = name.split("-")[0].lower()
        numbers = (version, f"{version} 0") if len(version) == 1 else (version,)
        for full, n, mark in product((short, f"gnu {short}", f"gnu {kind}general public license", f"{kind}general public license"),
                                     numbers, (" ", " v", " version ", "v")):
            for end in ("", " license"):
                stated = f"{full}{mark}{n}{end}"
                out |= {stated: f"{key}-short", f"{stated} only": f"{key}-short"}
                out |= {stated + later: f"{key}-later" for later in _LATER}
    return out


def _commons_names() -> dict[str, str]:
    out = {}
    for (key, long), (version, edition) in product(_COMMONS.items(), _EDITIONS.items()):
        n = version.replace(".", " ")
        for name, mark in product((key.replace("-", " "), *(f"creative commons {x}" for x in long)), (" ", " v", " license version ")):
            for end in ("", " license", f" {edition}", f" {edition} license"):
                out[f"{name}{mark}{n}{end}"] = f"{key}-{version}-short"
    return out


def _documentation_sentences() -> dict[str, str]:
    out, full = {}, "gnu free documentation license version"
    for version, date in _DOCUMENTATION.items():
        n = version.replace(".", " ")
        out |= {f"{full} {n} {date}": f"gfdl-{version}-text", f"under the terms of the {full} {n}": f"gfdl-{version}-short",
                f"under the terms of the {full} {n} or any later version": f"gfdl-{version}-later"}
    return out


def _documentation_names() -> dict[str, str]:
    out = {}
    for version, name, mark in product(_DOCUMENTATION, ("gfdl", "gnu fdl", "gnu free documentation license"), (" ", " v", " version ")):
        stated = f"{name}{mark}{version.replace('.', ' ')}"
        out |= {stated: f"gfdl-{version}-short", f"{stated} only": f"gfdl-{version}-short"}
        out |= {stated + later: f"gfdl-{version}-later" for later in _LATER}
    return out


#: Normalised sentences, or their telling parts, and their identifiers.
SENTENCES = {
    "apache license version 2 0 the license you may not use this file except in compliance with the license":
        "apache-header",
    "apache license version 2 0 january 2004": "apache-text",
    "you may not use this file except in compliance with the license": "apache-compliance",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and "
    "associated documentation files the software to deal in the software without restriction": "mit-grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial "
    "portions of the software": "mit-notice",
    "redistribution and use in source and binary forms with or without modification are permitted provided that "
    "the following conditions are met": "bsd-grant",
    "all advertising materials mentioning features or use of this software must display the following "
    "acknowledgement": "bsd-advertising",
    "be used to endorse or promote products derived from this software without specific prior written permission":
        "bsd-names",
    "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and "
    "accompanying documentation covered by this license": "boost-grant",
    "permission is granted to anyone to use this software for any purpose including commercial applications and to "
    "alter it and redistribute it freely subject to the following restrictions": "zlib-grant",
    "source code form is subject to the terms of the mozilla public license v 2 0": "mpl2-short",
    "the accompanying program is provided under the terms of this eclipse public license": "epl-text",
    "eclipse public license v 2 0": "epl2-title",
    "eclipse public license v 1 0": "epl1-title",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "creative commons legal code cc0 1 0 universal": "cc0-text",
    "to the extent possible under law the author s have dedicated all copyright and related and neighboring rights":
        "cc0-short",
    "has waived all copyright and related or neighboring rights to": "cc0-short",
    "this font software is licensed under the sil open font license version 1 1": "ofl-short",
    "sil open font license version 1 1 26 february 2007": "ofl-text",
    "the artistic license 2 0 copyright c 2000 2006 the perl foundation": "artistic2-short",
    "the intent of this document is to state the conditions under which a package may be copied": "artistic1-text",
} | {
    f"permission to use copy modify and {either}distribute this software for any purpose with or without fee is hereby "
    f"granted{proviso}": name
    for either in ("", "or ")
    for proviso, name in (("", "0bsd-grant"), (" provided that the above copyright notice and this permission notice "
                                               "appear in all copies", "isc-grant"))
} | {
    f"conditions of this creative commons {long[0]} 4 0 international public license": f"{key}-4.0-short"
    for key, long in _COMMONS.items()
} | {
    f"creative commons legal code {name} {version.replace('.', ' ')}": f"{key}-{version}-short"
    for key, long in _COMMONS.items() for name in long for version in _EDITIONS
} | {
    f"licensed under the eupl version {n}": f"eupl-1.{n[-1]}-short" for n in ("1 0", "1 1", "1 2")
} | {
    f"european union public licence v {n} eupl the european": f"eupl-1.{n[-1]}-text" for n in ("1 0", "1 1", "1 2")
} | _documentation_sentences() | _gnu_sentences()

#: Names that short statements use for a licence; each may be followed by "license".
NAMES = {name + end: key for key, names in {
    "apache-short": ("apache license version 2 0", "apache license 2 0", "apache license v2 0", "apache license v 2 0",
                     "apache license version 2", "apache 2 0", "apache 2", "apache v2", "apache software license 2 0",
                     "apache software license version 2 0"),
    "mit-short": ("mit", "expat", "mit expat"),
    "bsd3-short": ("bsd 3 clause", "3 clause bsd", "new bsd", "modified bsd", "revised bsd", "bsd 3 clause new or revised"),
    "bsd2-short": ("bsd 2 clause", "2 clause bsd", "simplified bsd", "freebsd"),
    "0bsd-short": ("0bsd", "zero clause bsd", "bsd zero clause"),
    "isc-short": ("isc",),
    "zlib-short": ("zlib", "zlib libpng"),
    "boost-short": ("boost software license version 1 0", "boost software license 1 0", "boost software license", "bsl 1 0"),
    "mpl2-short": ("mozilla public license version 2 0", "mozilla public license 2 0", "mozilla public license v 2 0",
                   "mozilla public license v2 0", "mpl 2 0", "mpl v2 0", "mpl2"),
    "epl2-short": ("eclipse public license version 2 0", "eclipse public license 2 0", "eclipse public license v 2 0",
                   "eclipse public license v2 0", "epl 2 0"),
    "epl1-short": ("eclipse public license version 1 0", "eclipse public license 1 0", "eclipse public license v 1 0",
                   "eclipse public license v1 0", "epl 1 0"),
    "unlicense": ("unlicense",),
    "ofl-short": ("sil open font license version 1 1", "sil open font license 1 1", "sil open font license v1 1",
                  "sil open font license", "open font license", "sil ofl 1 1", "sil ofl", "ofl 1 1", "ofl"),
    **{f"eupl-1.{n}-short": tuple(f"{name} {mark}1 {n}{later}" for name in ("eupl", "european union public licence", "european union public license")
                                  for mark in ("", "v", "v ", "version ") for later in ("", " or later")) for n in range(3)},
    "artistic2-short": ("artistic license version 2 0", "artistic license 2 0", "artistic license v2 0", "artistic 2 0"),
    "artistic1-short": ("artistic license version 1 0", "artistic license 1 0", "artistic license v1 0", "artistic 1 0"),
    # Families, for statements that leave the version open.
    "artistic-any": ("artistic", "perl artistic"),
    "bsd-any": ("bsd", "bsd style", "bsd type"),
    "eupl-any": ("eupl", "european union public"),
    "gfdl-any": ("gfdl", "gnu fdl", "gnu free documentation"),
    "gpl-any": ("gpl", "gnu gpl", "gnu general public"),
    "lgpl-any": ("lgpl", "gnu lgpl", "gnu lesser general public", "gnu library general public"),
    "agpl-any": ("agpl", "gnu agpl", "gnu affero general public"),
    "cc0-short": ("cc0", "cc0 1 0", "cc0 1 0 universal", "creative commons zero v1 0 universal", "creative commons zero"),
}.items() for name in names for end in ("", " license", " licence")} | _commons_names() | _documentation_names() | _gnu_names()

_RESERVED = "all rights reserved"

#: Licences in the order in which they are tried, each with its sentences.
RULES = (
    *(("Apache-2.0", ids) for ids in (
        ("apache-text", "apache-header"), ("apache-header",), ("apache-short", "apache-compliance"), ("apache-short",),
        ("apache-text",))),
    *((name, (*start, *ids)) for name, ids in (
        ("BSD-4-Clause", ("bsd-grant", "bsd-advertising", "bsd-names")), ("BSD-4-Clause", ("bsd-grant", "bsd-advertising")),
        ("BSD-3-Clause", ("bsd-grant", "bsd-names")), ("BSD-2-Clause", ("bsd-grant",)), ("BSD-3-Clause", ("bsd3-short",)))
      for start in (("reserved",), ())),
    ("BSD-2-Clause", ("bsd2-short",)),
    ("MIT", ("mit-grant", "mit-notice")),
    ("MIT", ("mit-grant",)),
    ("MIT", ("mit-short",)),
    ("ISC", ("isc-grant",)),
    ("ISC", ("isc-short",)),
    ("0BSD", ("0bsd-grant",)),
    ("0BSD", ("0bsd-short",)),
    ("Zlib", ("zlib-grant",)),
    ("Zlib", ("zlib-short",)),
    ("BSL-1.0", ("boost-grant",)),
    ("BSL-1.0", ("boost-short",)),
    ("MPL-2.0", ("mpl2-short",)),
    *((f"EPL-{n}.0", ids) for n in (2, 1) for ids in ((f"epl{n}-title", "epl-text"), (f"epl{n}-title",), (f"epl{n}-short",))),
    # The text of a GNU licence ends in a model of the notice.
    *(rule for key, name, *_ in _GNU for rule in (
        (name, (f"{key}-text", f"{key}-later")), (name, (f"{key}-text",)), (f"{name}-or-later", (f"{key}-later",)),
        (name, (f"{key}-short",)))),
    ("Unlicense", ("unlicense",)),
    ("CC0-1.0", ("cc0-text",)),
    ("CC0-1.0", ("cc0-short",)),
    *((f"{key.upper()}-{version}", (f"{key}-{version}-short",)) for version in _EDITIONS for key in _COMMONS),
    # The text of the font licence begins with the notice.
    *(("OFL-1.1", ids) for ids in (("ofl-short", "ofl-text"), ("ofl-text",), ("ofl-short",))),
    *(rule for v in _DOCUMENTATION for rule in (
        (f"GFDL-{v}", (f"gfdl-{v}-text", f"gfdl-{v}-later")), (f"GFDL-{v}", (f"gfdl-{v}-text",)),
        (f"GFDL-{v}-or-later", (f"gfdl-{v}-later",)), (f"GFDL-{v}", (f"gfdl-{v}-short",)))),
    *((f"EUPL-{v}", ids) for v in ("1.2", "1.1", "1.0") for ids in (
        (f"eupl-{v}-text", f"eupl-{v}-short"), (f"eupl-{v}-text",), (f"eupl-{v}-short",))),
    ("Artistic-2.0", ("artistic2-short",)),
    ("Artistic-1.0", ("artistic1-text",)),
    ("Artistic-1.0", ("artistic1-short",)),
    *((name, (f"{name.lower()}-any",)) for name in ("Artistic", "BSD", "EUPL", "GFDL", "GPL", "LGPL", "AGPL")),
    ("proprietary", ("reserved",)),
)

# In normalised texts \x01 ends a sentence, and line breaks stay.
_GAP = r"[ \r\n]+"
_WORD = r"[^ \r\n\x01]+"
_STATED = (
    r"(?:(?:(?!(?:if|no|not|never|unless|whether|when) )WORD ){0,8}?"
    r"(?:licensed|released|distributed|published|provided|offered|available|covered|redistributed) (?:to you )?under "
    r"(?:(?:the|either|both|terms|and|conditions|of|a) ){0,6}|spdx license identifier |license )"
    r"(?:NAMES)(?: (?:(?:and|or|the) ){0,3}(?:NAMES))*(?: licenses)?"
    r"(?: (?:see|with|which|as|at|https?)(?: WORD){0,24})?"
    r"|(?:(?!(?:if|no|not|never|unless|whether|when) )WORD ){0,8}?(?:is|are) (?:NAMES) licensed")


def _any(phrases: Iterable[str], gap: str = " ") -> str:
    """A pattern for the longest of the phrases; their common beginnings are tried once."""
    following: dict[str, list[str]] = {}
    for phrase in phrases:
        word, _, rest = phrase.partition(" ")
        following.setdefault(word, []).append(rest)
    return "|".join(word + (f"(?:{gap}(?:{_any(filter(None, rests), gap)})){'?' * ('' in rests)}" if any(rests) else "")
                    for word, rests in following.items())


def _normal(text: Column) -> Column:
    later = F.regexp_replace(F.lower(text), r"(?<=[0-9])\+(?![\p{L}\p{N}])", " or later")
    ended = F.regexp_replace(later, r"[.!?](?=[\s\u00A0\"')]|$)", "\x01")
    return F.concat(F.lit("\n"), F.regexp_replace(ended, r"[^\p{L}\p{N}\x01\r\n]+", " "))


def _known_sentences(text: Column, sentences: dict[str, str], names: dict[str, str]) -> Column:
    """Identifiers of the licence sentences of a text, in reading order."""
    stated = _STATED.replace("NAMES", _any(names)).replace(" ", _GAP).replace("WORD", _WORD)
    own_line = rf"(?<=[\r\n\x01] ?)(?:{stated}|{_RESERVED.replace(' ', _GAP)})(?= ?(?:[\r\n\x01]|$))"
    anywhere = rf"(?:{_any(sentences, '[ \r\n\x01]+')})(?![^ \r\n\x01])"
    found = F.regexp_extract_all(_normal(text), F.lit(rf"[ \r\n\x01](?:{anywhere}|{own_line})"), F.lit(0))
    known = sentences | names | {_RESERVED: "reserved"}
    table = F.create_map(*[F.lit(x) for pair in known.items() for x in pair])

    def identify(sentence: Column) -> Column:
        plain = F.trim(F.regexp_replace(sentence, r"[ \r\n\x01]+", " "))
        whole = F.try_element_at(table, plain)
        named = F.regexp_replace(plain, "^(?:.*?(?:under|identifier)|license|.*? (?:is|are)) ", "")
        each = F.regexp_extract_all(named, F.lit(rf"(?<![^ ])(?:{_any(names)})(?![^ ])"), F.lit(0))
        return F.when(whole.isNotNull(), F.array(whole)).otherwise(F.transform(each, lambda x: F.try_element_at(table, x)))

    return F.flatten(F.transform(found, identify))


def recognise_licenses(docs: DataFrame, sentences: dict[str, str] = SENTENCES,
                       names: dict[str, str] = NAMES, rules: tuple = RULES) -> DataFrame:
    """Return (doc_id, sentence_ids, licenses) for each row of ``docs``.

    ``docs`` needs doc_id and text; other columns are ignored.  ``licenses``
    names each licence once, in rule order, and is empty where none is stated,
    also for null and empty texts.  A statement that leaves the version open
    names the family, such as GPL or BSD.  Repeated rows each have a result, and
    an empty table gives an empty one.
    """
    # Identifiers stand as |a||b|, so a sequence matches only whole neighbours.
    table = F.array(*[F.struct(F.lit(name).alias("name"), F.lit("".join(f"|{x}|" for x in ids)).alias("ids"))
                      for name, ids in rules])
    start = F.struct(F.array_join(F.transform("sentence_ids", lambda x: F.concat(F.lit("|"), x, F.lit("|"))),
                                  "").alias("rest"),
                     F.array().cast("array<string>").alias("found"))

    def apply(state: Column, rule: Column) -> Column:
        hit = F.contains(state["rest"], rule["ids"])
        return F.when(hit, F.struct(F.replace(state["rest"], rule["ids"], F.lit("/")).alias("rest"),
                                    F.array_append(state["found"], rule["name"]).alias("found"))
                      ).otherwise(state)

    found = docs.select("doc_id", _known_sentences(F.coalesce("text", F.lit("")), sentences, names)
                        .alias("sentence_ids"))
    licenses = F.when(F.size("sentence_ids") == 0, F.array().cast("array<string>")).otherwise(
        F.array_distinct(F.aggregate(table, start, apply, lambda s: s["found"])))
    return found.select("doc_id", "sentence_ids", licenses.alias("licenses"))


def document_licenses_job(spark: SparkSession, source: str) -> DataFrame:
    """The licences that every document states."""
    return recognise_licenses(read_table(spark, source, "documents"))
