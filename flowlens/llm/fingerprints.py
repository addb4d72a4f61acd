"""Document fingerprints by I-Match, with a likeness between them.

Words that nearly every text has say little about a text, and so do words that
hardly any other has, which are often misspelt. The lexicon holds the words in
between, by their inverse document frequency. Hashing a text's words within the
whole lexicon would tell apart all texts that differ in one such word. So the
words are hashed within many small random subsets of the lexicon, and texts are
alike to the degree that these hashes agree.

A subset should hold about one word of a text, whatever the text's length. The
lexicon is therefore dealt into 32, 64, 128 or more subsets by a hash of the
word, and the first 32 of them are used. A text takes the number of subsets
that fits its number of distinct words, and the next larger one, so that texts
of similar length always have one in common.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.session import shared_dir

#: Subsets that are hashed, as a power of two.
SUBSETS_LOG = 5
SUBSETS = 1 << SUBSETS_LOG
#: Hexadecimal digits for each subset, and what stands for one without words.
DIGITS = 4
EMPTY = "." * DIGITS
#: Words up to which a lexicon is broadcast, at about 32 bytes each. A larger one is shuffled.
BROADCAST_TERMS = 2_000_000


def word_terms(text: Column) -> Column:
    """The distinct words of a text as hashes; a word is a run of letters and digits in lower case."""
    words = F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"))
    return F.transform(F.array_remove(words, ""), lambda word: F.xxhash64(word))


def lexicon(docs: DataFrame, idf: tuple[float, float] = (2.3, 6.9)) -> DataFrame:
    """The hashed words, ``term``, whose inverse document frequency over all of ``docs`` lies in a band.

    By default these are the words that a tenth to a thousandth of all texts
    have. Since every text counts once for each of its words, there are at most
    ``exp(idf[1])`` times as many as an average text has distinct words, however
    large the corpus. The lexicon is written to the shared folder, where it can
    be counted before it is broadcast.
    """
    n = docs.count()
    counts = docs.select(F.explode(word_terms(F.col("text"))).alias("term")).groupBy("term").count()
    known = counts.where(F.col("count").between(n * math.exp(-idf[1]), n * math.exp(-idf[0])))
    path = shared_dir(docs.sparkSession, "lexicon")
    known.select("term").write.parquet(path)
    return docs.sparkSession.read.schema("term long").parquet(path)


def _hashes(terms: Column, level: Column) -> Column:
    """A hash of the sorted terms in each subset, when the lexicon is dealt into ``2 ** level`` subsets."""

    def one(subset: Column) -> Column:
        own = F.filter(terms, lambda term: F.pmod(term, _subsets(level)) == subset)
        digest = F.right(F.lpad(F.lower(F.hex(F.xxhash64(own))), 16, "0"), F.lit(DIGITS))
        return F.when(F.size(own) > 0, digest).otherwise(EMPTY)

    return F.array_join(F.transform(F.sequence(F.lit(0), F.lit(SUBSETS - 1)), one), "")


def _subsets(level: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), level)


def fingerprints(texts: DataFrame, known: DataFrame, *keys: str, text: str = "text") -> DataFrame:
    """``keys`` and the ``fingerprint`` of each row's text, by the words of the lexicon ``known``.

    Equal texts have equal fingerprints. A text of which no word falls into the
    subsets, such as a null (which counts as empty) or blank one, has a digest
    of the whole text instead, which is like no other. Rows that agree in keys
    and text are returned once. Only the words that some subset uses leave the
    row, about fifty for a text of any length.
    """
    terms = texts.select(
        *keys, F.xxhash64(F.coalesce(text, F.lit(""))).alias("_whole"), word_terms(F.col(text)).alias("_terms")
    )
    level = F.greatest(F.lit(SUBSETS_LOG), F.floor(F.log2(F.greatest(F.size("_terms"), F.lit(1)))).cast("int"))
    terms = terms.withColumn("_level", level)
    used = F.filter("_terms", lambda term: F.pmod(term, _subsets(F.col("_level"))) < SUBSETS)
    words = terms.select(*keys, "_whole", "_level", F.explode_outer(used).alias("term"))
    small = known.count() <= BROADCAST_TERMS
    known = known.select("term", F.lit(True).alias("_known"))
    found = words.join(F.broadcast(known) if small else known, "term", "left")
    found = found.groupBy(*keys, "_whole", "_level").agg(
        F.array_sort(F.collect_set(F.when(F.col("_known"), F.col("term")))).alias("_found")
    )
    level = F.col("_level")
    hashes = F.concat(F.lpad(level.cast("string"), 2, "0"), _hashes(F.col("_found"), level), _hashes(F.col("_found"), level + 1))
    whole = F.concat(F.lit("="), F.lpad(F.lower(F.hex("_whole")), 16, "0"))
    return found.select(*keys, F.when(F.size("_found") > 0, hashes).otherwise(whole).alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """The share of equal hashes among the subsets in which either of two fingerprints has a word, from 0 to 1.

    Texts of which one has more than about three times as many distinct words
    as the other have no subsets in common and a likeness of 0.
    """
    width = SUBSETS * DIGITS
    above = F.left(a, F.lit(2)).try_cast("int") - F.left(b, F.lit(2)).try_cast("int")

    def place(i: Column, behind: Column) -> Column:
        """Where the hash of a subset begins; of neighbouring levels, one has the shared one last."""
        return (i * DIGITS + 3 + F.when(behind, width).otherwise(0)).cast("int")

    pairs = F.transform(
        F.sequence(F.lit(0), F.when(above == 0, 2 * SUBSETS - 1).otherwise(SUBSETS - 1)),
        lambda i: F.struct(
            F.substring(a, place(i, above == -1), F.lit(DIGITS)).alias("a"),
            F.substring(b, place(i, above == 1), F.lit(DIGITS)).alias("b"),
        ),
    )
    used = F.filter(pairs, lambda p: (p["a"] != EMPTY) | (p["b"] != EMPTY))
    equal = F.size(F.filter(used, lambda p: p["a"] == p["b"]))
    return F.when(a == b, 1.0).when(F.abs(above) <= 1, equal / F.greatest(F.size(used), F.lit(1))).otherwise(0.0)
