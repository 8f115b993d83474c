"""Mix documents so that sources, languages and topics get their target shares.

Iterative proportional fitting: the corpus is summed to cells (one per
combination of the mixed columns), and the cells' token weights are scaled to
one column's target shares after another until all hold. A document's
sampling probability is its cell's weight over its cell's tokens, scaled so
that the wanted part of the corpus is expected. All of it is DataFrame
operations; what is repeated works on the cells only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwork.session import run_folder, stored

MIXED = ("source", "lang", "topic")
#: Targets are the current token shares to this power: below 1, small sources gain.
EVENNESS = 0.7
#: Part of all tokens that the sample should have.
KEEP = 0.8
TOLERANCE = 1e-3
MAX_ROUNDS = 50
BYTES_PER_TOKEN = 4


def tokens(text: Column) -> Column:
    """Estimated tokens of a text: one for each four bytes begun, none for NULL."""
    return F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / BYTES_PER_TOKEN)


def topic(text: Column) -> Column:
    """What a text is about, as far as its form tells: tables, figures, code or prose.

    ``table`` has a column bar in every hundred characters, ``figures`` a
    digit in every ten, ``code`` a brace, bracket, semicolon or equals sign in
    every fifty; everything else, also an empty or NULL text, is ``prose``.
    """
    size = F.length(text)

    def often(characters: str, each: int) -> Column:
        return (size - F.length(F.translate(text, characters, ""))) * each >= F.greatest(size, F.lit(1))

    return (
        F.when(often("|\t", 100), "table")
        .when(often("0123456789", 10), "figures")
        .when(often("{}[]<>;=", 50), "code")
        .otherwise("prose")
    )


def even_targets(cells: DataFrame, column: str, evenness: float = EVENNESS) -> DataFrame:
    """Target shares of a column's values: their token shares to the power ``evenness``, rescaled."""
    sums = cells.groupBy(column).agg(F.pow(F.sum("tokens"), F.lit(evenness)).alias("share"))
    total = sums.agg(F.sum("share")).first()[0] or 1.0
    return sums.select(column, (F.col("share") / total).alias("share"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], folder: str) -> DataFrame:
    """The cells with ``weight``: token weights whose shares are the targets in every column.

    ``cells`` has the columns and ``tokens``; each target table its column
    and ``share``. A value without a target gets no weight. Stops when no
    share is off by over ``TOLERANCE``, or after ``MAX_ROUNDS`` rounds, where
    the targets contradict each other.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    weighted = cells.withColumn("weight", F.col("tokens").cast("double"))
    for turn in range(MAX_ROUNDS):
        off = F.lit(0.0)
        for column, wanted in targets.items():
            sums = weighted.groupBy(column).agg(F.sum("weight").alias("_sum"))
            scale = (
                sums.join(wanted, sums[column].eqNullSafe(wanted[column]), "left")
                .select(
                    sums[column].alias("_value"),
                    F.when(F.col("_sum") > 0, F.coalesce("share", F.lit(0.0)) * total / F.col("_sum")).otherwise(0.0).alias("_scale"),
                    F.abs(F.coalesce("share", F.lit(0.0)) - F.col("_sum") / total).alias("_off"),
                )
            )
            weighted = weighted.join(scale, F.col(column).eqNullSafe(F.col("_value")))
            off = F.greatest(off, F.col("_off"))
            weighted = weighted.withColumn("weight", F.col("weight") * F.col("_scale")).withColumn("off", off).drop("_value", "_scale", "_off")
            off = F.col("off")
        weighted = stored(weighted, f"{folder}/round-{turn}")
        if (weighted.agg(F.max("off")).first()[0] or 0) <= TOLERANCE:
            break
        weighted = weighted.drop("off")
    return weighted.select(*cells.columns, "weight")


def scale_to(weighted: DataFrame, keep: float) -> float:
    """The factor on the weights at which the part ``keep`` of all tokens is expected.

    No document is taken twice: a cell gives at most its tokens, and what it
    lacks the others make up for.
    """
    total = weighted.agg(F.sum("tokens")).first()[0] or 0
    factor, before = keep, -1.0
    while factor > before:
        full = F.col("weight") * factor >= F.col("tokens")
        given, open_weight = weighted.agg(
            F.sum(F.when(full, F.col("tokens")).otherwise(0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))
        ).first()
        if not open_weight:
            break
        before, factor = factor, max(factor, (keep * total - given) / open_weight)
    return factor


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_tokens`` and ``_draw``, a number from 0 to 1 that depends on ``doc_id`` and ``text`` only."""
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 11) / F.lit(float(1 << 53))
    return docs.withColumn("_tokens", tokens(F.col("text"))).withColumn("_draw", draw)


def mixing_probabilities(
    docs: DataFrame, columns: Sequence[str] = MIXED, keep: float = KEEP, targets: dict[str, DataFrame] | None = None
) -> DataFrame:
    """:func:`measured` documents with ``_probability`` and ``_kept``, whether the sample has the row.

    NULL is a value of the mixed columns like any other. ``targets`` gives a
    table of shares for some or all columns, the others are evened out.
    Repeated rows share their draw and a rerun repeats it. Empty texts have no
    tokens and stay.
    """
    folder = run_folder(docs.sparkSession, "mixing")
    cells = stored(docs.groupBy(*columns).agg(F.sum("_tokens").alias("tokens")), f"{folder}/cells")
    wanted = {c: stored((targets or {}).get(c) or even_targets(cells, c), f"{folder}/target-{i}") for i, c in enumerate(columns)}
    weighted = rake(cells, wanted, folder)
    chance = F.least(F.lit(1.0), F.col("weight") * scale_to(weighted, keep) / F.greatest("tokens", F.lit(1)))
    rates = weighted.select(*(F.col(c).alias(f"_cell{i}") for i, c in enumerate(columns)), chance.alias("_probability"))
    same = [F.col(c).eqNullSafe(F.col(f"_cell{i}")) for i, c in enumerate(columns)]
    return (
        docs.join(rates, same)
        .drop(*(f"_cell{i}" for i in range(len(columns))))
        .withColumn("_probability", F.when(F.col("_tokens") > 0, F.col("_probability")).otherwise(1.0))
        .withColumn("_kept", F.col("_draw") < F.col("_probability"))
    )
