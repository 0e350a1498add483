"""Removing repeated and almost repeated lines by a deletion-neighbourhood join, in built-in functions only.

Two lines are within one edit only if deleting at most one character from each makes them equal. Lines emit such
variants as hashed keys, equal keys are joined, and the edit distance is verified.

A corpus has as many variants as characters, so those that cannot match are never made. One edit leaves a half of a
line intact, and everything outside any window that holds it: only lines that share a half with another are cut into
windows, and only windows whose surroundings occur in another line emit their variants.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtide.functions.columns import pushdown_barrier
from roomtide.llm.frames import (
    Workspace,
    columns_except,
    prevent_broadcast,
    let,
    aggregate_for_skew_join,
)
from roomtide.session import materialize

_TRIM_CHARS = " \t\r"
# The hashed halves of a line, which identify it, and those it would share with a line one character shorter.
_HALF_HASH_COLUMNS = ["head", "tail"]
_SHORTER_HALF_HASH_COLUMNS = ["shorter_head", "shorter_tail"]


def deduplicate_lines(
    docs: DataFrame, max_edits: int = 1, min_edited_length: int = 10
) -> DataFrame:
    """``docs`` with every line taken out of ``text`` that repeats an earlier one, and with ``n_removed_lines``.

    Lines end at line feeds, are compared without surrounding blanks, and are ordered by ``doc_id`` and position. A
    line goes if any earlier line, kept or not, is within ``max_edits`` (0 or 1) insertions, deletions or replacements
    of a character. Lines shorter than ``min_edited_length``, whose meaning one edit changes, match only exactly.

    Blank lines stay, and lines of any length are compared whole. A text that loses nothing, null and empty ones
    included, is unchanged; one that loses every line is empty. Repeated rows are one document and get the same
    result. Rows without an id pass through and take no part. Other columns are kept, and no rows give no rows.
    """
    if max_edits not in (0, 1):
        raise ValueError(
            "A line has length ** max_edits variants, so max_edits must be 0 or 1"
        )
    texts = docs.select("doc_id", "text").dropna()
    with Workspace(docs.sparkSession) as work:
        digests = work.save(_hash_lines(texts)).filter("length > 0")
        others = [
            F.max(name).alias(name) for name in ("length", *_SHORTER_HALF_HASH_COLUMNS)
        ]
        firsts = digests.groupBy(_HALF_HASH_COLUMNS).agg(
            F.min("place").alias("place"), F.count("*").alias("copies"), *others
        )
        firsts = work.save(firsts)
        repeated = firsts.filter("copies > 1").select(
            *_HALF_HASH_COLUMNS, F.col("place").alias("earliest")
        )
        removed = (
            digests.join(repeated, _HALF_HASH_COLUMNS)
            .filter("place > earliest")
            .select("place")
        )
        if max_edits:
            suspects = work.save(
                _find_candidate_lines(
                    firsts.filter(F.col("length") >= max(min_edited_length, 1))
                )
            )
            windows = work.save(
                _split_into_windows(texts.join(prevent_broadcast(suspects), "doc_id"))
            )
            removed = removed.union(
                _find_near_duplicate_lines(work.save(_deletion_variants(windows)))
            )
        positions = F.collect_set("place.position").alias("positions")
        removals = materialize(
            removed.groupBy(F.col("place.doc_id").alias("id")).agg(positions)
        )

    lost = removals["positions"]
    return docs.join(
        prevent_broadcast(removals), docs["doc_id"] == removals["id"], "left"
    ).select(
        *columns_except(docs, ["text", "n_removed_lines"]),
        F.when(lost.isNull(), docs["text"])
        .otherwise(_remove_lines(docs["text"], lost))
        .alias("text"),
        F.coalesce(F.array_size(lost), F.lit(0)).cast("long").alias("n_removed_lines"),
    )


def _hash_lines(texts: DataFrame) -> DataFrame:
    lines = texts.select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("position", "line")
    )
    lines = lines.select(
        _line_location(), F.btrim("line", F.lit(_TRIM_CHARS)).alias("line")
    )
    length = F.col("length")
    halves = [
        *_half_hashes(length, _HALF_HASH_COLUMNS),
        *_half_hashes(length - 1, _SHORTER_HALF_HASH_COLUMNS),
    ]
    return lines.withColumn("length", F.length("line")).select(
        "place", "length", *halves
    )


def _line_location() -> Column:
    return F.struct("doc_id", "position").alias("place")


def _half_hashes(length: Column, names: list[str]) -> list[Column]:
    middle = F.shiftright(length, 1)
    parts = F.left("line", middle), F.right("line", length - middle)
    return [
        F.xxhash64(F.lit(side), length, parts[side]).alias(name)
        for side, name in enumerate(names)
    ]


def _find_candidate_lines(firsts: DataFrame) -> DataFrame:
    """The ``positions``, in each document, of the distinct lines that have a half in common with another."""
    halves = firsts.select(
        "place.*",
        F.explode(F.array(*_HALF_HASH_COLUMNS, *_SHORTER_HALF_HASH_COLUMNS)).alias(
            "half"
        ),
    )
    shared = aggregate_for_skew_join(
        halves, ["half"], F.count("*").alias("lines")
    ).filter("lines > 1")
    return (
        halves.join(shared, "half", "left_semi")
        .groupBy("doc_id")
        .agg(F.collect_set("position").alias("positions"))
    )


def _split_into_windows(texts: DataFrame) -> DataFrame:
    """The chosen lines cut into windows, each with a hash of the rest of its line as ``context``.

    The cuts depend on the length of the shorter line of a pair, so each line is cut for both roles. Windows widen
    with the square root of that length, which keeps both the hashing of contexts and that of variants cheap.
    """
    chosen = let(
        F.split("text", "\n"),
        lambda lines: F.transform(
            "positions",
            lambda at: F.struct(
                at.alias("position"),
                F.btrim(F.get(lines, at), F.lit(_TRIM_CHARS)).alias("line"),
            ),
        ),
    )
    lines = texts.select("doc_id", F.inline(chosen))
    lines = lines.select(
        _line_location(),
        "line",
        F.explode(F.array(F.lit(0), F.lit(1))).alias("surplus"),
    )
    shorter = F.length("line") - F.col("surplus")
    lines = lines.select(
        "*",
        pushdown_barrier(
            {"shorter": shorter, "width": (2 * F.sqrt(shorter)).cast("int") + 1}
        ),
    )
    shorter = F.col("shorter")
    width = F.col("width")
    start = F.col("start")
    cut = lines.withColumn(
        "start",
        F.explode(F.sequence(F.lit(0), F.greatest(shorter - 1, F.lit(0)), width)),
    )
    context = F.xxhash64(
        shorter, start, F.left("line", start), F.right("line", shorter - start - width)
    )
    window = F.substring("line", start + 1, width + F.col("surplus"))
    return cut.select(
        "place", "surplus", context.alias("context"), window.alias("window")
    )


def _deletion_variants(windows: DataFrame) -> DataFrame:
    """The hashed ``variant`` of a line for each character deleted from a window; a ``cut`` of 0 deletes none."""
    contexts = aggregate_for_skew_join(
        windows,
        ["context"],
        F.count("*").alias("lines"),
        F.min("surplus").alias("least"),
    )
    live = windows.join(
        contexts.filter("lines > 1 AND least = 0"), "context", "left_semi"
    )
    cuts = live.withColumn("cut", F.explode(F.sequence(F.lit(0), F.length("window"))))
    shortened = F.when(
        F.col("cut") > 0, F.overlay("window", F.lit(""), "cut", 1)
    ).otherwise(F.col("window"))
    variant = F.xxhash64("context", shortened)
    return cuts.select(variant.alias("variant"), "cut", "place", "window")


def _find_near_duplicate_lines(variants: DataFrame) -> DataFrame:
    """The places of the lines that are one edit from an earlier line.

    Lines that reach a variant by the same cut differ in that character alone, so the earliest stands for them all.
    Equal variants have equal contexts, which makes the distance of the windows that of the lines.
    """
    earliest = (
        variants.groupBy("variant", "cut")
        .agg(F.min(F.struct("place", "window")).alias("other"))
        .drop("cut")
    )
    later = variants.join(earliest, "variant").filter("other.place < place")
    return later.filter(F.levenshtein("window", "other.window", 1) >= 0).select("place")


def _remove_lines(text: Column, positions: Column) -> Column:
    def kept(lines: Column) -> Column:
        return F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), positions),
            lambda at: lines[at],
        )

    return F.array_join(let(F.split(text, "\n"), kept), "\n")
