"""Where the matches of a pattern stand in a text, as column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 512


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _total(sizes: Column) -> Column:
    return F.aggregate(sizes, F.lit(0), lambda a, b: a + b)


def running_total(sizes: Column) -> Column:
    """For each element of an array of integers, the sum up to and including it.

    An aggregate copies its state at every step, so the sums are not gathered in
    one. They are taken in blocks, each from the sums of the blocks before it.
    """

    def within(block: Column, before: Column) -> Column:
        return F.transform(block, lambda _, i: before + _total(F.slice(block, F.lit(1), i + 1)))

    def over(blocks: Column) -> Column:
        return _once(
            F.transform(blocks, _total),
            lambda totals: F.flatten(F.transform(blocks, lambda block, i: _once(_total(F.slice(totals, F.lit(1), i)), lambda before: within(block, before)))),
        )

    def cut(whole: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(whole), F.lit(1)), F.lit(BLOCK))
        return F.transform(starts, lambda at: F.slice(whole, at, F.lit(BLOCK)))

    return _once(sizes, lambda whole: _once(cut(whole), over))
