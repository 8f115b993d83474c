"""How document filters interact: what each removes after which others.

Every filter gets one stored table with the ids of the documents that fail it.
A filter after others removes those of its ids that no earlier filter's table
has (an anti-join), and is redundant for the rest (a semi-join). Documents that
pass every filter are only counted, never joined.

The stored ids are small as files but many once they are spread over sets of
filters, so the joins on documents are merge joins: a broadcast, chosen by the
files' size, would gather those rows in the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldwork.session import stored

#: Rows of one text spread over so many join keys.
_SALTS = 32


def _measured(docs: DataFrame, part: str, conditions: dict[str, Column], folder: str) -> DataFrame:
    """One narrow row for each document: a number of its own, the filters it fails and a digest of its text."""
    failed = F.filter(F.array(*[F.when(condition, F.lit(name)) for name, condition in conditions.items()]), lambda f: f.isNotNull())
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        failed.alias("failed"),
        F.unhex(F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)).alias("digest"),
    )
    return stored(rows, f"{folder}/documents")


def _later_copies(rows: DataFrame) -> DataFrame:
    """Rows whose text a smaller ``doc_id`` has too."""
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    salted = first.select("digest", "first", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))).alias("salt"))
    dealt = rows.withColumn("salt", F.pmod("row", F.lit(_SALTS)).cast("int"))
    return dealt.join(salted.hint("merge"), ["digest", "salt"]).where(F.col("doc_id") > F.col("first")).select(rows.columns)


def failing_ids(rows: DataFrame, labels: DataFrame, copies: str, folder: str) -> DataFrame:
    """One stored table a filter with the rows that fail it, their part and their labels."""
    known = labels.where(F.col("doc_id").isNotNull()).groupBy(F.col("doc_id").cast("bigint").alias("doc_id"))
    known = known.agg(*[F.max(F.when(F.col(c) == 1, 1).otherwise(0)).alias(n) for c, n in (("quality", "good"), ("toxic", "toxic"))])
    failing = rows.select("row", "doc_id", "part", F.explode("failed").alias("filter"))
    failing = failing.unionAll(_later_copies(rows).select("row", "doc_id", "part", F.lit(copies)))
    labelled = failing.join(known.hint("merge"), "doc_id", "left").select("filter", "row", "part", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("good", "toxic")])
    labelled.write.partitionBy("filter").parquet(f"{folder}/failing")
    return rows.sparkSession.read.schema(labelled.schema).parquet(f"{folder}/failing")


def _prefixes(names: Sequence[str], holding: bool) -> Column:
    """All sets of filters, as bits, that hold the row's filter or do not."""
    own = F.create_map(*[F.lit(x) for i, name in enumerate(names) for x in (name, 1 << i)])[F.col("filter")]
    return F.filter(F.sequence(F.lit(0), F.lit((1 << len(names)) - 1)), lambda s: (s.bitwiseAND(own) != 0) == F.lit(holding))


def interactions(docs: DataFrame, labels: DataFrame, part: str, conditions: dict[str, Column], copies: str, folder: str) -> DataFrame:
    """What every filter does at every place of every order, for each value of the column ``part``.

    ``conditions`` names the filters with the condition on a document under
    which it fails; one more, named ``copies``, fails texts that a smaller
    ``doc_id`` has too. Names are single letters. Intermediate tables go to the
    new folder ``folder``. Returns ``part``, ``filter_order`` (the letters),
    ``step`` (from 1) and, for the filter at that step: documents ``kept``
    after it, ``removed`` by it, ``redundant`` (fail it, but were removed
    before), ``unique_fails`` (fail no other filter), removed ones with label
    quality (``good_lost``) and toxic (``toxic_lost``), and ``shapley``, its
    removals summed over all orders. There are n! orders of n filters, so keep
    these few.

    A NULL text counts as empty and a NULL part as an empty one. A condition
    that is NULL is no failure. Repeated rows count each; of repeated labels
    any that is 1 counts. Rows without ``doc_id`` are no copies and have no
    labels. No documents give no rows.
    """
    names = sorted([*conditions, copies])
    rows = _measured(docs, part, conditions, folder)
    failing = failing_ids(rows, labels, copies, folder)

    steps = failing.withColumn("before", F.explode(_prefixes(names, False)))
    gone = failing.select("row", F.explode(_prefixes(names, True)).alias("before")).hint("merge")
    cell = ["part", "filter", "before"]
    removed = steps.join(gone, ["row", "before"], "left_anti").groupBy(cell)
    redundant = steps.join(gone, ["row", "before"], "left_semi").groupBy(cell)
    parts = rows.groupBy("part").agg(F.count("*").alias("documents"))
    zeros = parts.select("part", F.explode(F.array(*map(F.lit, names))).alias("filter")).withColumn("before", F.explode(_prefixes(names, False)))
    none = F.lit(0).cast("bigint")
    counts = (
        removed.agg(F.count("*").alias("removed"), none.alias("redundant"), F.sum("good").alias("good_lost"), F.sum("toxic").alias("toxic_lost"))
        .unionAll(redundant.agg(none, F.count("*"), none, none))
        .unionAll(zeros.select(*cell, none, none, none, none))
        .groupBy(cell)
        .agg(*[F.sum(c).alias(c) for c in ("removed", "redundant", "good_lost", "toxic_lost")])
    )

    bits = {name: 1 << i for i, name in enumerate(names)}
    orders = [("".join(o), at + 1, name, sum(bits[n] for n in o[:at])) for o in permutations(names) for at, name in enumerate(o)]
    orders = rows.sparkSession.createDataFrame(orders, "filter_order string, step int, filter string, before int")
    so_far = Window.partitionBy("part", "filter_order").orderBy("step")
    everywhere = Window.partitionBy("part", "filter")
    return (
        counts.join(orders, ["filter", "before"])
        .join(parts, "part")
        .select(
            "part",
            "filter_order",
            "step",
            (F.col("documents") - F.sum("removed").over(so_far)).alias("kept"),
            "removed",
            "redundant",
            F.max(F.when(F.col("step") == len(names), F.col("removed"))).over(everywhere).alias("unique_fails"),
            "good_lost",
            "toxic_lost",
            F.sum("removed").over(everywhere).alias("shapley"),
        )
    )
