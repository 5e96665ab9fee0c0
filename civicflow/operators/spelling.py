"""Closest stored text within two typing errors, found without comparing all pairs.

With at most two errors between two texts, either the first half of the stored
one has at most one, or the second half has none.  Two texts one error apart
are equal once each has lost at most one character.  So first halves are joined
on their shortened forms and second halves as they are, and only pairs that
share one are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_ERRORS = 2


def _shortened(side: str, part: Column) -> Column:
    """Hashes of ``part`` as it is and without each one of its characters, with the digits of the whole text."""
    return F.transform(F.sequence(F.lit(1), F.char_length(part) + 1),
                       lambda i: F.xxhash64(F.lit(side), "digits", F.overlay(part, F.lit(""), i, F.lit(1))))


def _whole(part: Column) -> Column:
    """The hash of an end as it is, with the digits of the whole text."""
    return F.xxhash64(F.lit("end"), "digits", part)


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _with_digits(texts: DataFrame) -> DataFrame:
    return texts.withColumn("digits", _digits(F.col("folded"))).withColumn("n", F.char_length("folded"))


def _stored_keys() -> Column:
    half = F.floor(F.col("n") / 2).cast("int")
    return F.concat(_shortened("start", F.substring("folded", F.lit(1), half)),
                    F.array(_whole(F.substring("folded", half + 1, F.col("n")))))


def _typed_keys() -> Column:
    """Keys of every beginning that can stand opposite a half with at most one error, and of every end opposite one without."""
    n = F.col("n")
    lengths = F.sequence(F.greatest(F.lit(0), F.floor(n / 2).cast("int") - 2), F.least(n, F.ceil(n / 2).cast("int") + 2))
    starts = F.transform(lengths, lambda m: _shortened("start", F.substring("folded", F.lit(1), m)))
    ends = F.transform(lengths, lambda m: _whole(F.substring("folded", n - m + 1, n)))
    return F.array_distinct(F.concat(F.flatten(starts), ends))


def closest_texts(typed: DataFrame, stored: DataFrame) -> DataFrame:
    """(``typed``, ``stored``, ``errors``) for each distinct ``typed`` text with a stored one at most two errors away.

    Both frames have one text column of that name.  An error is one character
    inserted, deleted or replaced, compared in lower case.  Texts with
    different digits never match.  The fewest errors win, then the smallest
    stored text.  NULL matches nothing; an empty text is a text.
    """
    asked = _with_digits(typed.where("typed IS NOT NULL").select(F.lower("typed").alias("folded")).distinct())
    held = _with_digits(stored.where("stored IS NOT NULL").groupBy(F.lower("stored").alias("folded")).agg(F.min("stored").alias("stored")))
    left = asked.select("folded", F.explode(_typed_keys()).alias("key"))
    right = held.select("stored", F.explode(F.array_distinct(_stored_keys())).alias("key"))
    errors = F.levenshtein("folded", F.lower("stored"), MAX_ERRORS)  # -1 beyond the limit
    near = left.join(right, "key").select("folded", "stored", errors.alias("errors")).where("errors >= 0")
    best = near.where(_digits(F.col("folded")) == _digits(F.lower("stored"))).groupBy("folded").agg(
        F.min(F.struct("errors", "stored")).alias("best"))
    texts = typed.where("typed IS NOT NULL").distinct().withColumn("folded", F.lower("typed"))
    return texts.join(best, "folded").select("typed", "best.stored", "best.errors")
