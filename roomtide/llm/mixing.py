"""Mixing a corpus to target token shares by iterative proportional fitting, in built-in functions only."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtide.functions.columns import first_match
from roomtide.llm.frames import Workspace, columns_except, aggregate_for_skew_join
from roomtide.session import materialize

# The relative token share of each value of a column, or the power to which its present shares are raised:
# 1 keeps them, 0 makes them equal.
Target = Mapping[object, float] | float

CELLS_PER_FILE = 1_000_000
# Keeps the weights finite where a target cannot be filled.
_MAX_WEIGHT = 1e12

log = logging.getLogger(__name__)


def word_count(text: Column | str) -> Column:
    """The number of runs of characters between ASCII white space; 0 for null."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), r"\s"), "")).cast(
        "long"
    )


def keyword_topic(text: Column | str, topics: int = 8, min_letters: int = 6) -> Column:
    """A topic for corpora that have no labels: a hash bucket of the text's most frequent long word.

    Ties go to the first word in code point order. A text without such a word has no topic.
    """
    words = F.sort_array(
        F.regexp_extract_all(text, F.lit(rf"\p{{L}}{{{min_letters},}}"), 0)
    )

    def tally(word: Column, run: Column, best: Column, most: Column) -> Column:
        return F.struct(
            word.alias("word"), run.alias("run"), best.alias("best"), most.alias("most")
        )

    def step(seen: Column, word: Column) -> Column:
        run = F.when(word == seen["word"], seen["run"] + 1).otherwise(1)
        return tally(
            word,
            run,
            F.when(run > seen["most"], word).otherwise(seen["best"]),
            F.greatest(run, seen["most"]),
        )

    nothing = F.lit(None).cast("string")
    keyword = F.aggregate(words, tally(nothing, F.lit(0), nothing, F.lit(0)), step)[
        "best"
    ]
    return (F.crc32(F.lower(keyword).cast("binary")) % topics).cast("int")


def sample_mixture(
    docs: DataFrame,
    targets: Mapping[str, Target],
    fraction: float = 0.5,
    seed: int = 0,
    tolerance: float = 1e-3,
    max_sweeps: int = 100,
) -> DataFrame:
    """``docs`` with each one's sampling ``probability``, and whether it is ``selected``.

    The selected documents hold, in expectation, ``fraction`` of all ``n_tokens``, shared out over the values of each
    column in ``targets`` as that says. Weights are raked on the table of tokens per combination of values until a
    sweep moves less than ``tolerance`` of the sample. No document is repeated, so a value with too few tokens is
    taken whole; where targets cannot all be met, the first column's are met best.

    The draw is a hash of ``doc_id`` and ``seed``: it survives retries, and repeated rows, like rows without an id,
    share their draw. Null is a value like any other, and a value that explicit shares omit gets nothing. Null or
    negative token counts are 0. Other columns are kept, and no rows give no rows.
    """
    if not targets or not 0 < fraction <= 1:
        raise ValueError(
            "Give at least one target, and a fraction above 0 and at most 1"
        )
    cell = F.xxhash64(*[F.xxhash64(docs[name]) for name in targets])
    values = [docs[name].alias(f"value_{axis}") for axis, name in enumerate(targets)]
    tokens = F.sum(F.greatest(docs["n_tokens"], F.lit(0))).alias("tokens")
    with Workspace(docs.sparkSession) as work:
        cells = work.save(docs.groupBy(cell.alias("cell"), *values).agg(tokens))
        count, total = cells.agg(F.count("*"), F.sum("tokens")).first()
        budget = fraction * (total or 0)
        files = count // CELLS_PER_FILE + 1
        weighted = cells.withColumn("weight", F.lit(float(fraction)))
        for axis, target in enumerate(targets.values()):
            weighted = weighted.withColumn(f"key_{axis}", F.xxhash64(f"value_{axis}"))
            weighted = weighted.join(
                _token_targets(cells, axis, target, budget), f"key_{axis}"
            )
        weighted = work.save(weighted.coalesce(files))
        for _ in range(max_sweeps):
            weighted = work.save(
                _run_raking_sweep(weighted, len(targets)).coalesce(files)
            )
            moved = weighted.agg(
                F.sum(
                    F.col("tokens") * F.abs(_sampling_probability() - F.col("before"))
                )
            ).first()[0]
            if (moved or 0) <= tolerance * budget:
                break
        else:
            log.warning(
                "The mixing weights were still moving after %d sweeps", max_sweeps
            )
        rates = materialize(
            weighted.select("cell", _sampling_probability().alias("probability"))
        )

    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), docs["doc_id"]), 11) / 2.0**53
    return docs.join(rates, cell == rates["cell"]).select(
        *columns_except(docs, ["probability", "selected"]),
        rates["probability"],
        (draw < rates["probability"]).alias("selected"),
    )


def _sampling_probability() -> Column:
    return F.least("weight", F.lit(1.0))


def _token_targets(
    cells: DataFrame, axis: int, target: Target, budget: float
) -> DataFrame:
    """The tokens that the sample should hold of each value of one column."""
    value = F.col(f"value_{axis}")
    if isinstance(target, Mapping):
        if min(target.values(), default=-1) < 0:
            raise ValueError("Explicit shares must name a value and cannot be negative")
        share = first_match(
            (value.eqNullSafe(name), float(part)) for name, part in target.items()
        ).otherwise(0.0)
    else:
        share = F.pow("tokens", float(target))
    margin = cells.groupBy(value).agg(F.sum("tokens").alias("tokens"))
    margin = margin.withColumn(
        "share", F.when(F.col("tokens") > 0, share).otherwise(0.0)
    )
    goal = F.col("share") * budget / (margin.agg(F.sum("share")).first()[0] or 1.0)
    return margin.select(
        F.xxhash64(value).alias(f"key_{axis}"), goal.alias(f"goal_{axis}")
    )


def _run_raking_sweep(cells: DataFrame, axes: int) -> DataFrame:
    """Scales the weights to each column's goals in turn, the first column last."""
    cells = cells.withColumn("before", _sampling_probability())
    for axis in reversed(range(axes)):
        margin = aggregate_for_skew_join(
            cells,
            [f"key_{axis}"],
            F.sum(F.col("tokens") * _sampling_probability()).alias("expected"),
        )
        factor = F.coalesce(F.try_divide(f"goal_{axis}", "expected"), F.lit(1.0))
        scaled = F.least(F.col("weight") * factor, F.lit(_MAX_WEIGHT))
        cells = (
            cells.join(margin, f"key_{axis}")
            .withColumn("weight", scaled)
            .drop("expected")
        )
    return cells
