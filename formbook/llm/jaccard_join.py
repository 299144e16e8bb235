"""An exact Jaccard similarity self-join of word n-gram sets, using prefix trees.

Each set is indexed in one size-bounded tree, usually together with its near duplicates. It is
compared with the sets in that tree, and probes any other tree that holds a candidate of compatible
size. Two sets are candidates if they share a *path*: a sequence of runs that could be the first
they have in common. A path is a single run unless it would produce too many candidates, as with
texts assembled from boilerplate. Such hot paths are extended with more runs, which splits up their
sets. This filtering never misses a similar pair.

Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``ngram`` words has
one n-gram containing all of them. A text with no words has an empty set and matches nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_sort,
    call_function,
    coalesce,
    col,
    count,
    isnotnull,
    least,
    lit,
    max_by,
    pmod,
    posexplode_outer,
    struct,
    when,
    xxhash64,
)

from formbook.llm.components import connected_components
from formbook.llm.frames import (
    TEXT_KEY,
    KeySalter,
    join_on_text_key,
    row_hash,
    unpack_row,
)
from formbook.llm.ngram_sets import build_ngram_sets
from formbook.llm.prefix_tree import PrefixTree
from formbook.operators.groups import first_row_per_group
from formbook.sources.storage import ScratchSpace

# Approximate capacity of a tree or a batch of probe sets, and the overhead per set, both in runs.
RUNS_PER_TREE = 2**16
_RUNS_PER_SET = 64

# Extend paths while that can save more than this many probes per set, up to a maximum length.
_SPARED_VISITS = 2
_LONGEST_PATH = 8
# Approximate cost of emitting one (set, path) row, measured in runs of a probe.
_RUNS_PER_STEP = 2
# Terminates a path that may already cover a set's entire overlap with a similar set.
_END_RUN_SENTINEL = 2**63 - 1

_COMPONENTS_SCHEMA = "node long, component long"
_PAIRS_SCHEMA = "a long, b long, intersection long, union long"


@dataclass(frozen=True)
class SimilarPairs:
    """Similar distinct sets. ``pairs`` has ``left_id`` <= ``right_id``, ``intersection``, ``union``.

    A set is identified by its smallest doc_id. ``members`` maps each row to that ``representative_id``.
    """

    pairs: DataFrame
    members: DataFrame


def find_near_duplicate_groups(
    docs: DataFrame,
    ngram: int = 5,
    percent: int = 80,
    runs_per_tree: int = RUNS_PER_TREE,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_shingles`` and ``component_id`` for every row.

    Two texts share an edge if their Jaccard similarity is at least ``percent``, and ``component_id``
    is the smallest id in the connected component. Sets that are already connected are not compared,
    so the cost of a large group is roughly linear rather than quadratic. Rows with a null id are
    matched as usual but never supply the ``component_id``, which is null if all ids in a group are.
    """
    with ScratchSpace(docs.sparkSession, "near-duplicates") as scratch:
        sizes, members = _cluster_members(docs, ngram, percent, runs_per_tree, scratch)
        group_ids_df = members.join(
            scratch.store(_min_doc_id_per_group(members, "label")), "label"
        )
        return scratch.keep(_join_group_ids(sizes, group_ids_df, "component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    ngram: int = 5,
    percent: int = 80,
    runs_per_tree: int = RUNS_PER_TREE,
) -> DataFrame:
    """Keep the row with the smallest id in each group from ``find_near_duplicate_groups``.

    Ties, including exact duplicates, are broken deterministically by the text hash and then by a
    hash of the whole row, so exactly one row is kept. Rows with no words are always kept.
    """
    with ScratchSpace(docs.sparkSession, "near-duplicates") as scratch:
        _, members = _cluster_members(docs, ngram, percent, runs_per_tree, scratch)
        sort_key = struct(col("doc_id").isNull().alias("has_no_id"), *TEXT_KEY)
        firsts_df = scratch.store(
            members.groupBy("label").agg(F.min(sort_key).alias("first"))
        )
        key_counts_df = (
            members.groupBy(*TEXT_KEY, "label").count().join(firsts_df, "label")
        )
        key_counts_df = key_counts_df.withColumn("is_first", sort_key == col("first"))
        duplicate_keys_df = key_counts_df.where((col("count") > 1) | ~col("is_first"))
        duplicate_keys_df = scratch.keep(
            duplicate_keys_df.select(*TEXT_KEY, "is_first")
        )
    unique_df, _ = join_on_text_key(docs, duplicate_keys_df, "left_anti")
    tied_keys_df = duplicate_keys_df.where(col("is_first"))
    if tied_keys_df.isEmpty():
        return unique_df
    tied_df, _ = join_on_text_key(docs, tied_keys_df, "left_semi")
    packed_df = tied_df.select(struct("*").alias("row"))
    firsts_df = first_row_per_group(
        packed_df, ["row.doc_id", "row.text"], [row_hash(docs.schema)]
    )
    return unique_df.union(unpack_row(firsts_df))


def similar_pairs(
    docs: DataFrame,
    ngram: int = 5,
    percent: int = 80,
    runs_per_tree: int = RUNS_PER_TREE,
) -> SimilarPairs:
    """Return all similar pairs of distinct sets. Exact duplicates are collapsed, but near duplicates
    are expanded into pairs, so use ``find_near_duplicate_groups`` if only the groups are needed.
    """
    with ScratchSpace(docs.sparkSession, "similar-pairs") as scratch:
        sets = build_ngram_sets(docs, ngram, percent, scratch)
        pairs_df = _PrefixForest(sets.distinct, percent, runs_per_tree, scratch).pairs()
        min_ids_df = scratch.store(_min_doc_id_per_group(sets.members, "set_id"))
        doc_pairs_df = pairs_df.join(min_ids_df.toDF("a", "a_id"), "a").join(
            min_ids_df.toDF("b", "b_id"), "b"
        )
        sorted_ids = array_sort(array("a_id", "b_id"))
        id_cols = sorted_ids[0].alias("left_id"), sorted_ids[1].alias("right_id")
        members = sets.members.join(min_ids_df, "set_id")
        return SimilarPairs(
            scratch.keep(doc_pairs_df.select(*id_cols, "intersection", "union")),
            scratch.keep(_join_group_ids(sets.sizes, members, "representative_id")),
        )


def _cluster_members(
    docs: DataFrame, ngram: int, percent: int, runs_per_tree: int, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Return every row's set size, and the group ``label`` of each row that may have a match."""
    sets = build_ngram_sets(docs, ngram, percent, scratch)
    components_df = _PrefixForest(
        sets.distinct, percent, runs_per_tree, scratch
    ).components()
    members = sets.members.withColumnRenamed("set_id", "label")
    return sets.sizes, scratch.store(_apply_label_updates(members, components_df))


def _min_doc_id_per_group(members: DataFrame, group_col: str) -> DataFrame:
    return members.groupBy(group_col).agg(F.min("doc_id").alias("smallest_id"))


def _join_group_ids(sizes: DataFrame, group_ids_df: DataFrame, name: str) -> DataFrame:
    group_ids_df = (
        group_ids_df.select(*TEXT_KEY, "smallest_id")
        .distinct()
        .toDF("its_id", "its_hash", name)
    )
    condition = col("doc_id").eqNullSafe(col("its_id")) & (
        col("text_hash") == col("its_hash")
    )
    group_id = coalesce(name, "doc_id").alias(name)
    return sizes.join(group_ids_df, condition, "left").select(
        *TEXT_KEY, "n_shingles", group_id
    )


def _apply_label_updates(rows: DataFrame, updates_df: DataFrame) -> DataFrame:
    joined_df = rows.join(updates_df.toDF("label", "new_label"), "label", "left")
    return joined_df.withColumn("label", coalesce("new_label", "label")).drop(
        "new_label"
    )


class _PrefixForest:
    """Sets partitioned into prefix trees. Each set has a group ``label``, initially its own id."""

    def __init__(
        self, sets: DataFrame, percent: int, runs_per_tree: int, scratch: ScratchSpace
    ):
        self._percent = percent
        self._limit = runs_per_tree
        self._scratch = scratch
        self._load = F.size("runs") + _RUNS_PER_SET
        self._count, total_load = sets.agg(count("*"), F.sum(self._load)).first()
        self._homes = 1 + 2 * (total_load or 0) // runs_per_tree
        sets = sets.withColumn("home", pmod(xxhash64("anchor"), lit(self._homes)))
        salted_df = KeySalter(sets, "home", self._load, self._limit, scratch).deal(
            ["set_id"], "tree"
        )
        label = col("set_id").alias("label")
        self._sets = scratch.store(
            salted_df.select("tree", "set_id", "size", "runs", label)
        )

    def pairs(self) -> DataFrame:
        """Return each pair of similar sets ``a`` and ``b`` exactly once."""
        candidates_df = self._meetings(self._sets)
        probes_df = self._visits(
            candidates_df, candidates_df, col("tree") < col("host")
        )
        return self._walk(self._sets, probes_df, _find_similar_pairs, _PAIRS_SCHEMA)

    def components(self) -> DataFrame:
        """Return each ``set_id`` with its connected component label, computed in two passes.

        In the first pass, only the best candidate set for each run probes other trees, which is
        enough to connect most of a large group. Any edge still missing has an endpoint outside the
        largest group on the path its sets share, so only those sets probe in the second pass.
        """
        sets = self._sets
        for is_first_pass in (True, False):
            probes_df = (
                self._visits_of_envoys(sets)
                if is_first_pass
                else self._visits_of_outsiders(sets)
            )
            edges_df = self._scratch.store(
                self._walk(
                    sets,
                    probes_df,
                    _find_spanning_edges,
                    _COMPONENTS_SCHEMA,
                    is_first_pass,
                )
            )
            if not edges_df.isEmpty():
                sets = _apply_label_updates(
                    sets, connected_components(edges_df, self._scratch)
                )
                sets = self._scratch.store(
                    sets if is_first_pass else sets.select("set_id", "label")
                )
        return sets.select("set_id", "label")

    def _visits_of_envoys(self, sets: DataFrame) -> DataFrame:
        paths_df = self._first_steps(sets)
        priority = struct(col("reach") / col("size"), "set_id")
        candidate = struct("path", "tree", "set_id", "label", "size", "reach")
        best_per_path_df = paths_df.groupBy("path").agg(
            max_by(candidate, priority).alias("envoy")
        )
        return self._visits(best_per_path_df.select("envoy.*"), paths_df)

    def _visits_of_outsiders(self, sets: DataFrame) -> DataFrame:
        candidates_df = self._meetings(sets)
        return self._visits(
            candidates_df.where(col("label") != col("largest")), candidates_df
        )

    def _first_steps(self, sets: DataFrame) -> DataFrame:
        initial_state = {"path": 0, "last_run": -1, "shared": 0, "ways": 1.0}
        return self._next_steps(
            sets.withColumns(
                {name: lit(value) for name, value in initial_state.items()}
            )
        )

    def _next_steps(self, sets: DataFrame) -> DataFrame:
        """Extend each set's ``path`` with every run that could be the next shared with a match.

        ``shared`` is the weight of the path, and ``reach`` is the largest set size that could still
        meet the threshold. ``ways`` estimates the set's number of paths of this length, and
        ``onward`` estimates the number of extensions of this path.
        """
        percent = self._percent
        shared = col("shared")
        size = col("size")

        def is_valid_extension(step: Column) -> Column:
            can_meet_threshold = 100 * (shared + step["rest"]) >= percent * size
            return (step["run"] > col("last_run")) & can_meet_threshold

        sentinel = {"run": _END_RUN_SENTINEL, "weight": 0, "rest": 0}
        sentinel = struct(
            *(lit(value).cast("long").alias(name) for name, value in sentinel.items())
        )
        max_overlap = shared + col("step.rest")
        max_size_sum = call_function("div", (100 + percent) * max_overlap, lit(percent))
        return (
            sets.withColumn(
                "steps", F.filter(array_append("runs", sentinel), is_valid_extension)
            )
            .withColumn("choices", F.size("steps"))
            .select("*", posexplode_outer("steps").alias("choice", "step"))
            .where(isnotnull("choice"))
            .select(
                *("tree", "set_id", "label", "size"),
                xxhash64("path", "step.run").alias("path"),
                col("step.run").alias("last_run"),
                (shared + col("step.weight")).alias("shared"),
                (max_size_sum - size).alias("reach"),
                (col("ways") * col("choices")).alias("ways"),
                (col("choices") - col("choice")).alias("onward"),
                self._load.alias("load"),
            )
        )

    def _meetings(self, sets: DataFrame) -> DataFrame:
        """Return the candidate sets on each path shared by several groups, with its ``largest`` group."""
        paths_df = self._first_steps(sets)
        finished_dfs = []
        for length in range(1, _LONGEST_PATH + 1):
            stats_df = self._scratch.store(self._traffic(paths_df))
            candidates_df = self._scratch.store(
                paths_df.join(stats_df, "path").where(_passes_size_filter())
            )
            avoidable_probes = (
                stats_df.where(col("is_crowded")).agg(F.sum("visits")).first()[0] or 0
            )
            if (
                avoidable_probes <= _SPARED_VISITS * self._count
                or length == _LONGEST_PATH
            ):
                break
            finished_dfs.append(candidates_df.where(~col("is_crowded")))
            hot_paths_df = candidates_df.where(col("is_crowded")).join(
                sets.select("set_id", "runs"), "set_id"
            )
            paths_df = self._next_steps(hot_paths_df)
        return reduce(DataFrame.union, finished_dfs, candidates_df).drop(
            "least_size", "most_reach"
        )

    def _traffic(self, paths_df: DataFrame) -> DataFrame:
        """Compute statistics for paths shared by several groups. A path ``is_crowded`` if its probes
        (``visits``) cost more than extending it. A set's paths may all lead to the same trees, so
        each is charged only its share of a probe, and no level costs more than the probes would have.
        """
        group_stats_df = paths_df.groupBy("path", "last_run", "label").agg(
            count("*").alias("holders"),
            F.sum(col("load") / col("ways")).alias("fares"),
            F.sum("onward").alias("steps"),
            *_size_bounds(),
        )
        num_outside_largest = F.sum("holders") - F.max("holders")
        num_probes = num_outside_largest.cast("double") * (
            least(F.sum("holders"), lit(self._homes)) - 1
        )
        probe_cost = num_probes * F.sum("fares") / F.sum("holders")
        is_extendable = col("last_run") < _END_RUN_SENTINEL
        is_hot_path = is_extendable & (probe_cost > _RUNS_PER_STEP * F.sum("steps"))
        path_stats_df = group_stats_df.groupBy("path", "last_run").agg(
            max_by("label", "holders").alias("largest"),
            num_outside_largest.alias("outsiders"),
            num_probes.alias("visits"),
            is_hot_path.alias("is_crowded"),
            *_size_bounds("least_size", "most_reach"),
        )
        has_candidates = (col("outsiders") > 0) & (
            col("least_size") <= col("most_reach")
        )
        return path_stats_df.where(has_candidates).drop("last_run")

    def _visits(
        self,
        probe_paths_df: DataFrame,
        paths_df: DataFrame,
        tree_filter: Column | None = None,
    ) -> DataFrame:
        """Pair each probing ``set_id`` with every target tree (``host``) that may contain a match."""
        only_label = when(F.min("label") == F.max("label"), F.min("label")).alias(
            "only_label"
        )
        targets_df = paths_df.groupBy("path", col("tree").alias("host")).agg(
            only_label, *_size_bounds()
        )
        tree_filter = col("tree") != col("host") if tree_filter is None else tree_filter
        has_other_label = ~col("label").eqNullSafe(col("only_label"))
        joined_df = probe_paths_df.join(self._scratch.store(targets_df), "path")
        return (
            joined_df.where(tree_filter & has_other_label & _passes_size_filter())
            .select("set_id", "host")
            .distinct()
        )

    def _walk(
        self,
        sets: DataFrame,
        probes_df: DataFrame,
        join_func: Callable,
        schema: str,
        self_join: bool = True,
    ) -> DataFrame:
        """Run ``join_func`` on a tree replica per probe batch and, if ``self_join``, on each tree alone."""
        probe_sets_df = sets.drop("tree").join(
            probes_df.toDF("set_id", "tree"), "set_id"
        )
        probe_sets_df = self._scratch.store(
            probe_sets_df.withColumn("is_stored", lit(False))
        )
        salter = KeySalter(
            probe_sets_df, "tree", self._load, self._limit, self._scratch
        )
        indexed_df = sets.withColumn("is_stored", lit(True))
        percent = self._percent
        tasks_df = salter.copy(indexed_df, "task").unionByName(
            salter.deal(["set_id"], "task")
        )
        if self_join:
            tasks_df = tasks_df.unionByName(indexed_df.withColumn("task", col("tree")))
        return tasks_df.groupBy("task").applyInArrow(
            lambda table: join_func(table, percent), schema
        )


def _size_bounds(size: str = "size", reach: str = "reach") -> tuple[Column, Column]:
    return F.min(size).alias("least_size"), F.max(reach).alias("most_reach")


def _passes_size_filter() -> Column:
    return (col("least_size") <= col("reach")) & (col("size") <= col("most_reach"))


def _find_spanning_edges(sets: pa.Table, percent: int) -> pa.Table:
    """Map each label that is connected to a smaller one to the smallest label in its component."""
    unique_labels, initial_labels = np.unique(sets["label"], return_inverse=True)
    labels = initial_labels.copy()
    for matches in PrefixTree(sets, percent).links(labels):
        is_merged = np.zeros(len(unique_labels), bool)
        is_merged[labels[matches.partners]] = is_merged[labels[matches.stored]] = True
        labels[is_merged[labels]] = is_merged.argmax()
    edges = np.unique(
        np.stack([initial_labels, labels])[:, initial_labels != labels], axis=1
    )
    return pa.table(
        {"node": unique_labels[edges[0]], "component": unique_labels[edges[1]]}
    )


def _find_similar_pairs(sets: pa.Table, percent: int) -> pa.Table:
    """Return similar pairs between indexed and probe sets, or within the tree for a self-join task."""
    set_ids, sizes, is_stored = (
        sets[name].to_numpy() for name in ("set_id", "size", "is_stored")
    )
    pair_chunks = [np.empty((3, 0), np.int64)]
    is_self_join = sets["task"][0] == sets["tree"][0]
    for stored_index, matches, overlaps in PrefixTree(sets, percent).links(set_ids):
        is_new = matches > stored_index if is_self_join else ~is_stored[matches]
        pair_chunks.append(
            np.stack([np.full_like(matches, stored_index), matches, overlaps])[
                :, is_new
            ]
        )
    a, b, overlaps = np.hstack(pair_chunks)
    union = sizes[a] + sizes[b] - overlaps
    return pa.table(
        {"a": set_ids[a], "b": set_ids[b], "intersection": overlaps, "union": union}
    )
