"""Document fingerprints that stay comparable between texts of very unequal length.

A text is read as the set of its five-word shingles, and its fingerprint keeps
every shingle hash that lies below a fixed fraction of the hash range. Which
hashes are kept does not depend on the other shingles of the text, so the
fingerprint of a union is the union of the fingerprints, and the share of common
hashes estimates how far one text holds or resembles another. A fingerprint
grows with its text: about one hash in every ``1 / fraction`` words.

Defined results: letter case does not matter, and any run of ASCII white space is
one space. A text of one to four words is one shingle. A text without words, or null,
has an empty fingerprint; two empty ones are alike (1), an empty and another one
are not (0). A text whose hashes all lie above the fraction keeps its smallest
hash, so only texts without words are empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
FRACTION = 1 / 4
_OTHER_SPACE = r"[\x09-\x0D]+"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where the body names it for each array element."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def shingle_hashes(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """One 64-bit hash for each run of ``shingle_words`` words, repeats included."""
    plain = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), _OTHER_SPACE, " ")
    words = F.transform(F.array_remove(F.split(plain, " "), ""), lambda word: F.xxhash64(word))

    def shingles(hashes: Column) -> Column:
        starts = F.slice(hashes, 1, F.greatest(F.size(hashes) - (shingle_words - 1), F.least(F.size(hashes), F.lit(1))))
        return F.transform(starts, lambda first, i: F.xxhash64(
            first, *(F.get(hashes, i + F.lit(step)) for step in range(1, shingle_words))))

    return _let(words, shingles)


def _below(hashes: Column, fraction: float) -> Column:
    """Distinct hashes below the fraction in ascending order, or the smallest if there are none below it."""
    limit = F.lit(min(int(fraction * 2**64), 2**64 - 1) - 2**63)
    return _let(F.filter(hashes, lambda value: value <= limit), lambda kept: (
        F.when(F.size(kept) > 0, F.sort_array(F.array_distinct(kept)))
        .when(F.size(hashes) > 0, F.array(F.array_min(hashes))).otherwise(kept)))


def sketch(text: Column, fraction: float = FRACTION, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The kept hashes of a text, an ascending array of longs."""
    return _let(shingle_hashes(text, shingle_words), lambda hashes: _below(hashes, fraction))


def merged(left: Column, right: Column, fraction: float = FRACTION) -> Column:
    """The sketch of both texts' shingles together."""
    return _let(F.array_union(left, right), lambda hashes: _below(hashes, fraction))


def resemblance(left: Column, right: Column) -> Column:
    """Estimated share of the shingles of either text that both have, from 0 to 1."""
    either = F.size(F.array_union(left, right))
    return F.when((F.size(left) == 0) & (F.size(right) == 0), 1.0).otherwise((F.size(left) + F.size(right)) / either - 1)


def containment(part: Column, whole: Column) -> Column:
    """Estimated share of the shingles of ``part`` that ``whole`` has, from 0 to 1."""
    return F.when(F.size(part) == 0, 1.0).otherwise(F.size(F.array_intersect(part, whole)) / F.size(part))


def as_text(hashes: Column) -> Column:
    """A sketch as text: its hashes as numbers, separated by spaces."""
    return F.concat_ws(" ", hashes.cast("array<string>"))
