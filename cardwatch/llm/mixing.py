"""Mix sources of documents to target weights by dependent rounding.

Every source gets a target size in words, and each of its documents the same
expected number of copies, target over source size. The whole part of it is
taken outright. The fractions are rounded by the pivotal method: two documents
meet, expected words move from one to the other until one of them is wholly in
or out, and the undecided one goes on to the next. Documents meet first within
small groups of like size, then what each group leaves undecided meets in a next
level of groups, and so on like a tournament. The sum of words never changes on
the way, and no task sees more than a few hundred documents at once. The last
undecided document of a source is cut to what is still missing. All draws derive
from the ids and a seed, so a mix can be repeated.

Null and blank texts have size 0 and are never taken. A null source is a source
of its own. Each row without an id is decided alone. Rows of a source that repeat an
id count as one document of their joint size, so all or none of them are taken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.storage import cut_lineage
from .lookup import lookup_table

WORD = r"[^\x20\x09-\x0D]+"
GROUP = 64  # documents that meet in one group, on average
MOST_COPIES = 3
SIZE_CLASSES_PER_DOUBLING = 4
NO_ID = -(1 << 62)  # rows without an id are numbered downwards from here


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def first_words(text: Column, n: Column) -> Column:
    """A text up to the end of its word number ``n``."""
    words, gaps = F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.split(text, WORD, -1)
    size = lambda parts: F.aggregate(F.slice(parts, F.lit(1), n.cast("int")), F.lit(0), lambda a, x: a + F.length(x))
    return F.left(text, size(words) + size(gaps))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_copies: int = MOST_COPIES) -> DataFrame:
    """``source``, ``source_size``, ``target`` from documents with ``source`` and ``size``.

    Weights are given to the sources in code point order, over and over. Targets share the whole size by weight; none exceeds ``most_copies``
    times its source, and what that leaves over is shared again. That is a
    level per unit of weight up to which every source fills, found from running
    sums over the sources in the order in which they are full.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy("source")) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(rank, F.lit(len(weights))) + 1).cast("int"))
    full = totals.withColumn("weight", weight.cast("double")).withColumn("most", most_copies * F.col("source_size").cast("double"))
    # one row per source from here on
    order = Window.orderBy(F.col("most") / F.col("weight"), "source")
    so_far, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(so_far), F.lit(0.0))
    level = left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(so_far), F.lit(0.0)))
    levels = full.withColumn("level", level).withColumn("fits", F.col("level") * F.col("weight") <= F.col("most"))
    level = F.min(F.when(F.col("fits"), F.struct(F.col("most") / F.col("weight"), "level"))).over(everything)["level"]
    return levels.select("source", "source_size", F.least(F.col("most"), F.coalesce(level * F.col("weight"), F.col("most"))).alias("target"))


def _draw(seed: int, *columns) -> Column:
    """Uniform in [0, 1) from a hash."""
    return F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(1 << 52)) / float(1 << 52)


def _meet(seed: int):
    """One step of the pivotal method: the undecided document so far meets the next one.

    Words move one way or the other, at odds that leave each document's
    expectation as it is, until one of the two is out (0) or taken (1).
    """

    def step(a: Column, b: Column) -> Column:
        p, q = a["p"] * a["size"], b["p"] * b["size"]  # expected words of each
        p_room, q_room = a["size"] - p, b["size"] - q
        to_next, to_first = F.least(p, q_room), F.least(p_room, q)
        forwards = _draw(seed, a["id"], b["id"]) * (to_next + to_first) < to_first
        first_goes_on = F.when(forwards, p > q_room).otherwise(q <= p_room)
        is_taken = F.when(forwards, p > q_room).otherwise(q > p_room)
        decided = F.when(first_goes_on, b["id"]).otherwise(a["id"])
        rest = F.when(first_goes_on, p + F.when(forwards, -to_next).otherwise(to_first)).otherwise(q + F.when(forwards, to_next).otherwise(-to_first))
        size = F.when(first_goes_on, a["size"]).otherwise(b["size"])
        return F.struct(
            F.when(first_goes_on, a["id"]).otherwise(b["id"]).alias("id"),
            size.alias("size"),
            (rest / size).alias("p"),
            F.when(is_taken, F.concat(a["taken"], F.array(decided))).otherwise(a["taken"]).alias("taken"),
        )

    return step


def _level(units: DataFrame, keys: list[str], seed: int) -> DataFrame:
    """Let the documents of each group meet, largest first; leaves one undecided and the ids taken."""
    groups = units.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("size", "id", "p")), asc=False).alias("units"))
    first = F.col("units")[0]
    start = F.struct(first["id"].alias("id"), first["size"].alias("size"), first["p"].alias("p"), F.array().cast("array<long>").alias("taken"))
    end = F.aggregate(F.slice("units", F.lit(2), F.size("units")), start, _meet(seed))
    return groups.select("source", end.alias("end")).select("source", "end.id", "end.size", "end.p", "end.taken")


def _grouped(units: DataFrame, by: list[str], seed: int) -> DataFrame:
    """Deal the units of each ``by`` into groups of about GROUP."""
    n = lookup_table(units.groupBy(*by).agg(F.ceil(F.count("*") / GROUP).alias("groups")))
    return units.join(n, by).select(*units.columns, F.pmod(F.xxhash64(F.lit(seed), "id"), "groups").alias("group"))


def round_fractions(units: DataFrame, seed: int) -> DataFrame:
    """``units`` (source, id, size > 0, 0 < p < 1) -> ``source``, ``id``, ``part``: 1 for documents taken, less for one per source."""
    size_class = F.floor(F.log2(F.col("size") + 1.0) * SIZE_CLASSES_PER_DOUBLING)
    left = _grouped(units.withColumn("class", size_class), ["source", "class"], seed)
    left, taken, depth = cut_lineage(_level(left, ["source", "class", "group"], seed)), None, 0
    while True:
        ids = left.select("source", F.explode("taken").alias("id"), F.lit(1.0).alias("part"))
        taken = ids if taken is None else taken.union(ids)
        left, depth = left.drop("taken"), depth + 1
        most = left.groupBy("source").count().agg(F.max("count")).first()[0] or 0
        if most <= 1:
            return taken.union(left.select("source", "id", F.col("p").alias("part")))
        if most > 4 * GROUP:
            left = cut_lineage(_level(_grouped(left, ["source"], seed + depth), ["source", "group"], seed + depth))
        else:
            left = cut_lineage(_level(left, ["source"], seed + depth))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), seed: int = 7, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """What a mix takes of every document: ``key``, ``size``, ``source_size``, ``target`` and ``taken``, in words.

    ``copies`` counts whole copies; ``extra_words`` are those of one more, cut copy.
    """
    # "0" before every name and "1" for null: a key without nulls that sorts null last
    name = F.coalesce(F.concat(F.lit("0"), F.col(source).cast("string")), F.lit("1"))
    row_id = F.coalesce(F.col(key).cast("long"), F.lit(NO_ID) - F.monotonically_increasing_id())
    sizes = cut_lineage(docs.select(row_id.alias("id"), name.alias("source"), word_count(F.col(text).cast("string")).alias("size")))
    targets = lookup_table(source_targets(sizes, weights))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rated = sizes.join(targets, "source").select("id", "source", "size", "source_size", "target", F.round(rate, 12).alias("rate"))
    fractions = rated.withColumn("p", F.col("rate") - F.floor("rate")).where("size > 0 AND p > 0")
    fractions = fractions.groupBy("source", "id").agg(F.sum("size").alias("size"), F.max("p").alias("p"))
    rounded = round_fractions(fractions, seed)
    whole = F.when(F.col("size") > 0, F.floor("rate")).otherwise(0)
    mixed = rated.join(rounded, ["source", "id"], "left").withColumn("more", F.round(F.coalesce("part", F.lit(0.0)) * F.col("size")).cast("long"))
    full = (F.col("size") > 0) & (F.col("more") == F.col("size"))
    return mixed.select(
        F.when(F.col("id") > NO_ID, F.col("id")).alias(key),
        "size",
        "source_size",
        "target",
        (whole * F.col("size") + F.col("more")).alias("taken"),
        (whole + full.cast("int")).cast("int").alias("copies"),
        F.when(full, 0).otherwise(F.col("more")).alias("extra_words"),
    )
