"""Exact Jaccard self-join on word shingles, using the size-aware method of Deng, Tao and Li (2018).

When each set is sorted by ascending shingle frequency, two similar sets share two shingles within short prefixes.
*Small* sets generate candidates by enumerating the two-element subsets of their prefixes. *Large* sets have too many
subsets, so they scan the posting lists of their prefix shingles and count matches. The size boundary between the two
is chosen to minimize the estimated cost on the input. Every candidate pair is then verified on the full sets.

Documents with identical sets are represented by the one with the smallest id, and documents that share too few
shingles with the corpus to match anything are filtered out first. Shingles are compared by 64-bit hash.
"""

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomtide.functions.columns import union_all
from roomtide.llm.batches import to_utf8_bytes
from roomtide.llm.components import with_component_id, connected_components
from roomtide.llm.frames import Workspace, prevent_broadcast, aggregate_for_skew_join
from roomtide.llm.shingles import (
    shingle_set_digest,
    count_shared_shingles,
    shingle_hashes,
)
from roomtide.session import materialize

# A posting list with more similarly sized sets than this probably contains a large group of near-duplicates.
LONG_POSTING_LIST_THRESHOLD = 32
# Cost of writing and shuffling one key, relative to one comparison with a posting list entry.
KEY_COST = 20


@dataclass(frozen=True)
class JaccardJoin:
    """Self-join that links documents whose ``width``-word shingle sets have a similarity of at least ``percent``.

    ``boundary`` is the maximum size of a small set, chosen by a cost model by default. It does not affect results.

    The input requires ``doc_id`` and ``text``; other columns are ignored. A text with fewer than ``width`` words is a
    single shingle. A text that is null or has no words has an empty set and matches nothing. Texts are never
    truncated. Rows are deduplicated by id, rows with a null id are dropped, and empty input gives empty output.
    """

    width: int = 5
    percent: int = 75
    boundary: int | None = None

    def __post_init__(self):
        if self.width < 1 or not 50 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the similarity must be above 50 and at most 100 percent"
            )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, the smallest id in its connected component.

        ``original_id`` is the smallest id with an identical set. Documents already known to be connected are not
        compared, so a large group of near-duplicates is processed in linear time.
        """
        with Workspace(docs.sparkSession) as workspace:
            members_df, sets_df = self._distinct_sets(docs, workspace)
            prefixes_df = workspace.save(self._prefixes(sets_df))
            seed_groups_df = connected_components(
                self._crowd_links(prefixes_df, sets_df, workspace), workspace
            )
            links_df = self._join(
                with_component_id(prefixes_df, "id", seed_groups_df, "group"),
                sets_df,
                workspace,
            )
            components_df = connected_components(
                links_df.select("id", "other_id").union(seed_groups_df), workspace
            )
            result_df = with_component_id(
                members_df, "original_id", components_df, "component_id"
            )
            return materialize(
                result_df.select("doc_id", "n_shingles", "component_id", "original_id")
            )

    def links(self, docs: DataFrame) -> DataFrame:
        """Return all links between distinct sets, and from each exact duplicate to its original, with ``similarity``.

        Each set is identified by its smallest document id, and ``doc_id`` is always less than ``other_id``.
        """
        with Workspace(docs.sparkSession) as workspace:
            members_df, sets_df = self._distinct_sets(docs, workspace)
            links_df = self._join(
                self._prefixes(sets_df).withColumn("group", F.col("id")),
                sets_df,
                workspace,
            )
            ordered_df = links_df.select(
                F.least("id", "other_id"), F.greatest("id", "other_id"), "similarity"
            )
            duplicates_df = members_df.filter("doc_id != original_id").select(
                "original_id", "doc_id", F.lit(1.0)
            )
            return materialize(
                ordered_df.union(duplicates_df).toDF("doc_id", "other_id", "similarity")
            )

    def _distinct_sets(
        self, docs: DataFrame, workspace: Workspace
    ) -> tuple[DataFrame, DataFrame]:
        """Return every document with its ``original_id``, and the distinct shingle sets that could have a match."""
        texts_df = docs.select(
            F.col("doc_id").cast("long"), to_utf8_bytes("text").alias("text")
        ).dropna(subset="doc_id")
        digests_df = texts_df.select(
            "doc_id", F.inline(F.array(shingle_set_digest(F.col("text"), self.width)))
        )
        digests_df = workspace.save(digests_df.dropDuplicates(["doc_id"]))
        originals_df = workspace.save(
            digests_df.filter("size > 0")
            .groupBy("digest", "size")
            .agg(F.min("doc_id").alias("id"))
        )
        members_df = digests_df.join(originals_df, ["digest", "size"], "left").select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.coalesce("id", "doc_id").alias("original_id"),
        )

        shared_counts_df = count_shared_shingles(
            texts_df, self.width, digests_df.agg(F.sum("size")).first()[0] or 0
        )
        has_min_overlap = 100 * F.col("shared") >= (self.percent - 50) * F.col("size")
        candidate_ids_df = workspace.save(
            shared_counts_df.join(originals_df, F.col("doc_id") == F.col("id"))
            .filter(has_min_overlap)
            .select("doc_id")
        )
        candidates_df = texts_df.join(
            prevent_broadcast(candidate_ids_df), "doc_id", "left_semi"
        ).dropDuplicates(["doc_id"])
        sets_df = candidates_df.select(
            F.col("doc_id").alias("id"),
            shingle_hashes(F.col("text"), self.width).alias("shingles"),
        )
        return members_df, workspace.save(sets_df)

    def _prefixes(self, sets_df: DataFrame) -> DataFrame:
        """Return each set's prefix: the shingles (``key``) that could be among the first two shared with a match.

        ``reach`` is the size of the largest set that could still match if this shingle is the second one shared.
        Shingles unique to one set are dropped. ``typicality`` is the mean log frequency of all of a set's shingles.
        """
        postings_df = sets_df.select(
            "id",
            F.size("shingles").cast("long").alias("size"),
            F.explode("shingles").alias("key"),
        )
        frequencies_df = aggregate_for_skew_join(
            postings_df, ["key"], F.count("*").alias("frequency")
        ).filter("frequency > 1")
        set_window = Window.partitionBy("id")
        max_overlap = (
            F.row_number()
            .over(set_window.orderBy(F.desc("frequency"), "key"))
            .cast("long")
            + 1
        )
        ranked_df = postings_df.join(frequencies_df, "key").select(
            "key",
            "id",
            "size",
            (
                F.floor(max_overlap * (100 + self.percent) / self.percent)
                - F.col("size")
            ).alias("reach"),
            (F.sum(F.log("frequency")).over(set_window) / F.col("size")).alias(
                "typicality"
            ),
        )
        return ranked_df.filter(100 * F.col("reach") >= self.percent * F.col("size"))

    def _crowd_links(
        self, prefixes_df: DataFrame, sets_df: DataFrame, workspace: Workspace
    ) -> DataFrame:
        """Return verified links that connect large groups of near-duplicates, using a few comparisons per member.

        Several groups can share all their posting lists, such as pages built from parts of one template. Sets that
        match no leader therefore select new leaders among themselves, until no leader matches a large group.
        """
        link_dfs, remaining_df = [], prefixes_df
        while True:
            pairs_df = workspace.save(self._with_leaders(remaining_df))
            if pairs_df.isEmpty():
                return union_all([*link_dfs, pairs_df])
            links_df = workspace.save(
                self._verified(pairs_df, sets_df).drop("similarity")
            )
            link_dfs.append(links_df)
            if (
                links_df.groupBy("other_id")
                .count()
                .filter(F.col("count") >= LONG_POSTING_LIST_THRESHOLD)
                .count()
                == 0
            ):
                return union_all(link_dfs)
            assigned_ids_df = (
                links_df.select("id").union(pairs_df.select("other_id")).distinct()
            )
            remaining_df = workspace.save(
                remaining_df.join(prevent_broadcast(assigned_ids_df), "id", "left_anti")
            )

    def _with_leaders(self, prefixes_df: DataFrame) -> DataFrame:
        """Pair each set in a long posting list with the list's leaders that pass the size filter.

        Sizes are bucketed on a log scale, four buckets per doubling. Each bucket's leader is the set with the highest
        ``typicality``, which is the most likely to match.
        """
        bucketed_df = prefixes_df.withColumn("size_class", F.floor(4 * F.log2("size")))
        leader = F.min(F.struct(-F.col("typicality"), "id", "size")).alias("leader")
        buckets_df = aggregate_for_skew_join(
            bucketed_df, ["key", "size_class"], F.count("*").alias("length"), leader
        )
        pairs_df = prefixes_df.join(
            buckets_df.filter(F.col("length") > LONG_POSTING_LIST_THRESHOLD), "key"
        ).filter("id != leader.id")
        passes_size_filter = 100 * F.least(
            "size", "leader.size"
        ) >= self.percent * F.greatest("size", "leader.size")
        return (
            pairs_df.filter(passes_size_filter)
            .select("id", F.col("leader.id").alias("other_id"))
            .distinct()
        )

    def _join(
        self, prefixes_df: DataFrame, sets_df: DataFrame, workspace: Workspace
    ) -> DataFrame:
        """Return all links between sets in different groups."""
        entries_df = workspace.save(
            _filter_candidate_entries(workspace.save(prefixes_df))
        )
        boundary = (
            _choose_size_boundary(entries_df)
            if self.boundary is None
            else self.boundary
        )
        is_small = F.col("size") <= boundary
        subsets_df = workspace.save(_prefix_pair_entries(entries_df.filter(is_small)))
        pruned_groups_df = prevent_broadcast(
            workspace.save(self._distant_crowds(entries_df, sets_df, workspace))
        )
        small_pairs_df = _find_prefix_matches(
            subsets_df, subsets_df, pruned_groups_df
        ).distinct()
        large_pairs_df = (
            _find_prefix_matches(
                entries_df.filter(~is_small), entries_df, pruned_groups_df
            )
            .groupBy("id", "other_id")
            .count()
        )
        return self._verified(
            workspace.save(
                small_pairs_df.union(large_pairs_df.filter("count >= 2").drop("count"))
            ),
            sets_df,
        )

    def _distant_crowds(
        self, entries_df: DataFrame, sets_df: DataFrame, workspace: Workspace
    ) -> DataFrame:
        """Return each ``id`` with every large ``other_group`` that shares a posting list with it but cannot match.

        A set's overlap with a group member is at most its overlap with the group's first set, plus the shingles the
        member adds to that set. One comparison can therefore prune a whole group: ``slack`` is the largest shortfall
        that any member could cover.
        """
        probes_df = (
            _find_candidate_groups(entries_df, entries_df)
            .filter(F.col("members") > LONG_POSTING_LIST_THRESHOLD)
            .select("id", "group", "other_group")
        )
        members_df = entries_df.filter(
            _is_indexed() & (F.col("id") != F.col("group"))
        ).select("id", "group", "group")
        overlaps_df = workspace.save(
            self._compared(
                probes_df.union(members_df).toDF("id", "group", "other_id").distinct(),
                sets_df,
            )
        )
        scaled_overlap = (100 + self.percent) * F.col("common")
        slack = F.max(
            F.greatest(
                100 * F.col("size") - scaled_overlap,
                -self.percent * F.col("other_size"),
            )
        ).alias("slack")
        with_slack_df = overlaps_df.join(
            aggregate_for_skew_join(
                overlaps_df.filter("group = other_id"), ["other_id"], slack
            ),
            "other_id",
        )
        pruned_groups_df = with_slack_df.filter(
            scaled_overlap + F.col("slack") < self.percent * F.col("size")
        )
        return pruned_groups_df.select("id", F.col("other_id").alias("other_group"))

    def _compared(self, pairs_df: DataFrame, sets_df: DataFrame) -> DataFrame:
        """Add each pair's set sizes (``size``, ``other_size``) and intersection size (``common``)."""
        return (
            pairs_df.join(sets_df.toDF("other_id", "others"), "other_id")
            .join(sets_df, "id")
            .select(
                *pairs_df.columns,
                F.size("shingles").cast("long").alias("size"),
                F.size("others").cast("long").alias("other_size"),
                F.explode(
                    F.array(
                        F.size(F.array_intersect("shingles", "others")).cast("long")
                    )
                ).alias("common"),
            )
        )

    def _verified(self, pairs_df: DataFrame, sets_df: DataFrame) -> DataFrame:
        union_size = F.col("size") + F.col("other_size") - F.col("common")
        links_df = self._compared(pairs_df, sets_df).filter(
            100 * F.col("common") >= self.percent * union_size
        )
        return links_df.select(
            "id", "other_id", (F.col("common") / union_size).alias("similarity")
        )


def _is_indexed() -> Column:
    """Return whether a prefix entry belongs in the inverted index.

    A set is only probed by sets at least as large, so only entries whose ``reach`` covers its own size are indexed.
    """
    return F.col("reach") >= F.col("size")


def _filter_candidate_entries(prefixes_df: DataFrame) -> DataFrame:
    """Keep the prefix entries that could match an entry from another group.

    ``rivals`` counts the indexed entries from other groups in the same posting list. ``witness`` is the MinHash of
    the list's ids: the more similar two lists are, the more likely they are to share it.
    """
    min_hash = F.min(F.when(_is_indexed(), F.xxhash64("id"))).alias("witness")
    group_stats_df = aggregate_for_skew_join(
        prefixes_df, ["key", "group"], F.count_if(_is_indexed()).alias("own"), min_hash
    )
    list_aggregates = (
        F.sum("own").alias("length"),
        F.count("*").alias("groups"),
        F.min("witness").alias("witness"),
    )
    list_stats_df = aggregate_for_skew_join(
        group_stats_df, ["key"], *list_aggregates
    ).filter("groups > 1 AND length > 0")
    candidate_counts_df = (
        group_stats_df.drop("witness")
        .join(list_stats_df, "key")
        .selectExpr("key", "group", "length - own AS rivals", "witness")
    )
    return (
        prefixes_df.join(candidate_counts_df, ["key", "group"])
        .filter(_is_indexed() | (F.col("rivals") > 0))
        .drop("typicality")
    )


def _build_inverted_index(entries_df: DataFrame) -> DataFrame:
    renamed_columns = [
        F.col(name).alias(f"other_{name}") for name in ("group", "id", "size", "reach")
    ]
    return entries_df.filter(_is_indexed()).select("key", *renamed_columns)


def _find_candidate_groups(probes_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Join each probe to every size-compatible ``other_group`` in its posting list.

    ``members`` is the number of entries the group has in that list.
    """
    size_bounds = F.min("other_size").alias("low"), F.max("other_reach").alias("high")
    groups_df = (
        _build_inverted_index(entries_df)
        .groupBy("key", "other_group")
        .agg(*size_bounds, F.count("*").alias("members"))
    )
    return probes_df.join(groups_df, "key").filter(
        "group != other_group AND size BETWEEN low AND high AND reach >= low"
    )


def _find_prefix_matches(
    probes_df: DataFrame, entries_df: DataFrame, pruned_groups_df: DataFrame
) -> DataFrame:
    """Return one row per key that a probe shares with a smaller set in another group, within both prefixes.

    Probes join to groups before their members, so they never scan their own group, a group that fails the size
    filter, or one listed in ``pruned_groups_df``.
    """
    return (
        _find_candidate_groups(probes_df, entries_df)
        .join(pruned_groups_df, ["id", "other_group"], "left_anti")
        .join(_build_inverted_index(entries_df), ["key", "other_group"])
        .filter(
            "(other_size, other_id) < (size, id) AND reach >= other_size AND other_reach >= size"
        )
        .select("id", "other_id")
    )


def _choose_size_boundary(entries_df: DataFrame) -> int:
    """Return the size boundary that maximizes the savings from enumerating subsets instead of scanning posting lists.

    A subset only eliminates candidates if its shingles have different posting lists; two similar lists produce the
    same candidates again. Costs are aggregated into log-scale size buckets, eight per doubling, so at most a few
    hundred rows are collected to the driver.
    """
    similar_lists_df = entries_df.groupBy("id", "size", "witness").agg(
        F.count("*").alias("lists"), F.sum("rivals").alias("rivals")
    )
    prefix_length = F.sum("lists")
    scan_cost = KEY_COST * prefix_length + F.sum("rivals")
    enumeration_cost = KEY_COST * prefix_length * (prefix_length - 1) / 2 + F.sum(
        F.col("rivals") * (F.col("lists") - 1) / 2
    )
    savings_df = similar_lists_df.groupBy("id", "size").agg(
        (scan_cost - enumeration_cost).alias("saving")
    )
    buckets = sorted(
        (row.size, row.saving)
        for row in savings_df.groupBy(F.floor(8 * F.log2("size")))
        .agg(F.max("size").alias("size"), F.sum("saving").alias("saving"))
        .collect()
    )
    cumulative_savings = list(accumulate((saving for _, saving in buckets), initial=0))
    return [0, *(size for size, _ in buckets)][
        cumulative_savings.index(max(cumulative_savings))
    ]


def _prefix_pair_entries(entries_df: DataFrame) -> DataFrame:
    """Return one entry for each pair of a set's prefix shingles, using the ``reach`` of the later shingle."""
    earlier_df = entries_df.select(
        "id", F.col("key").alias("earlier_key"), F.col("reach").alias("earlier_reach")
    )
    subsets_df = entries_df.join(earlier_df, "id").filter("earlier_reach > reach")
    return subsets_df.select(
        F.xxhash64("earlier_key", "key").alias("key"), "group", "id", "size", "reach"
    )
