"""Document fingerprints by winnowing runs of words, in Spark expressions only.

Every run of ``k`` words is hashed, and every window of ``2**levels`` runs keeps
its least hash, the rightmost of equal ones.  Two texts that share at least
k + 2**levels - 1 words in a row therefore share a hash.  A kept run is one
number: its hash above its position counted down, so that the least number is
the least hash and, of equal ones, the rightmost.

Scripts written without spaces and words of over 32 characters (minified code,
encoded data) are cut into single characters, each a word of its own, so that an
edit changes only the runs around it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_POSITION = (1 << 31) - 1
_SPACES = " \t\n\v\f\r"
_UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}]"
#: None of these scripts begins before this character, which is quicker to look for.
_FIRST_UNSPACED = r"[\x{0E00}-\x{10FFFF}]"
_SOLID = r"[^\x20\x09-\x0D]"
_LONGEST = 32
# A character that starts a long word, or follows one that was just cut off.
_LONG = rf"(?:(?<!{_SOLID})(?={_SOLID}{{{_LONGEST + 1}}})|\G(?<={_SOLID})){_SOLID}"


def _words(text: Column) -> Column:
    return F.split(F.btrim(text, F.lit(_SPACES)), "[\\x20\\x09-\\x0D]+")


def _cut(text: Column) -> Column:
    """The text with spaces around each character that is a word of its own."""
    return F.regexp_replace(F.regexp_replace(text, _UNSPACED, " $0 "), _LONG, "$0 ")


def _computed(column: Column) -> Column:
    """The same value, computed once: later filters on it do not repeat its expression."""
    return F.explode(F.array(column))


def with_fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint",
                     k: int = 5, levels: int = 3) -> DataFrame:
    """Add column ``name``: the kept runs of ``text`` in text order, packed.

    ``run_hashes`` and ``run_positions`` unpack them.  Texts with fewer than k
    words have one run, of all their words; null and empty texts have one run
    too, the same for all of them.  Equal texts have equal fingerprints,
    whatever white space stands between their words.
    """
    words, runs = f"_{name}_words", f"_{name}_runs"
    given = F.coalesce(text, F.lit(""))
    out = docs.withColumn(words, _computed(_words(given)))
    solid = given.rlike(_FIRST_UNSPACED) | F.exists(words, lambda x: F.char_length(x) > _LONGEST)
    out = out.withColumn(words, F.transform(F.when(solid, _words(_cut(given))).otherwise(F.col(words)), lambda x: F.xxhash64(x)))

    def run(word: Column, i: Column) -> Column:
        hashed = F.xxhash64(word, *[F.get(words, i + n) for n in range(1, k)])
        return hashed.bitwiseAND(F.lit(_POSITION << 32)).bitwiseOR(F.lit(_POSITION) - i)

    starts = F.slice(words, F.lit(1), F.greatest(F.size(words) - (k - 1), F.lit(1)))
    out = out.withColumn(runs, F.transform(starts, run)).drop(words)
    last = F.greatest(F.size(runs) - ((1 << levels) - 1), F.lit(1))
    out = out.withColumn(name, F.col(runs)).withColumn(runs, last)
    for step in range(levels):  # the least of twice as many neighbours each time
        ahead = F.slice(name, F.lit((1 << step) + 1), F.size(name))
        out = out.withColumn(name, F.zip_with(name, ahead, lambda a, b: F.least(a, b)))
    return out.withColumn(name, _computed(F.array_distinct(F.slice(name, F.lit(1), F.col(runs))))).drop(runs)


def run_hashes(fingerprint: str) -> Column:
    """The hashes of the kept runs, in text order."""
    return F.transform(fingerprint, lambda x: F.shiftright(x, 32))


def run_positions(fingerprint: str) -> Column:
    """The number of the word at which each kept run starts, from 0."""
    return F.transform(fingerprint, lambda x: F.lit(_POSITION) - x.bitwiseAND(F.lit(_POSITION)))


def likeness(a: str, b: str) -> Column:
    """Distinct hashes that both fingerprints hold, as a share of those that either holds."""
    shared, either = F.array_intersect(run_hashes(a), run_hashes(b)), F.array_union(run_hashes(a), run_hashes(b))
    return F.size(shared) / F.size(either)


def as_text(fingerprint: str) -> Column:
    """The hashes as one string."""
    return F.array_join(F.transform(run_hashes(fingerprint), lambda x: F.hex(x)), " ")
