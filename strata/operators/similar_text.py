"""Joining texts that differ by a few typing errors, without comparing all pairs.

If one text turns into another by at most ``most`` edits, then of ``most + 1`` pieces of
the one, at least one is untouched and stands in the other, shifted by no more than
``most`` places. So pieces are join keys: the pairs that share one are all that can be
near, and edit distance confirms them as soon as they meet. No near pair is lost, and only
near pairs are stored or sent on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _piece_start(piece: Column, length: Column, pieces: int) -> Column:
    return F.floor(piece * length / pieces).cast("int")


def _range(first: Column, last: Column) -> Column:
    """Whole numbers from ``first`` to ``last``, none if ``last`` is smaller."""
    return F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))


def _pieces(text: Column, most: int) -> Column:
    """``(length, piece, letters)`` of the pieces that a text is cut into."""
    size = F.length(text)

    def cut(piece: Column) -> Column:
        start, end = _piece_start(piece, size, most + 1), _piece_start(piece + 1, size, most + 1)
        return F.struct(size.alias("length"), piece.alias("piece"), F.substring(text, start + 1, end - start).alias("letters"))

    return F.transform(F.sequence(F.lit(0), F.lit(most)), cut)


def _places(text: Column, most: int) -> Column:
    """What pieces of any text within ``most`` edits could be found in this one."""
    size = F.length(text)

    def of_length(length: Column) -> Column:
        def of_piece(piece: Column) -> Column:
            start, end = _piece_start(piece, length, most + 1), _piece_start(piece + 1, length, most + 1)
            shifts = _range(F.greatest(start - most, F.lit(0)), F.least(start + most, size - (end - start)))
            return F.transform(
                shifts,
                lambda at: F.struct(length.alias("length"), piece.alias("piece"), F.substring(text, at + 1, end - start).alias("letters")),
            )

        return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(most)), of_piece))

    lengths = F.sequence(F.greatest(size - most, F.lit(0)), size + most)
    return F.array_distinct(F.flatten(F.transform(lengths, of_length)))


def near_text_pairs(a: DataFrame, b: DataFrame, text_a: str, text_b: str, most: int = 2) -> DataFrame:
    """Distinct pairs ``(text_a, text_b)`` of texts within ``most`` edits of each other.
    Null texts match nothing."""
    left = a.select(F.col(text_a)).distinct().select(text_a, F.explode(_places(F.col(text_a), most)).alias("key"))
    right = b.select(F.col(text_b)).distinct().select(text_b, F.explode(_pieces(F.col(text_b), most)).alias("key"))
    near = F.levenshtein(F.col(text_a), F.col(text_b), most) >= 0  # -1 stands for more than ``most``
    return left.join(right, "key").where(near).select(text_a, text_b).distinct()
