"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Uses prefix filtering; see Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection"
(2008). When shingles are sorted by ascending frequency, similar sets must share a shingle in their
prefixes, so only prefixes are joined. The length, positional and suffix filters prune most
candidate pairs during that join, and each remaining pair is verified once.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm.arrays import to_list_array, mix64, sizes_to_offsets
from ordermill.llm.frames import Batches, array_sum, temp_column_name
from ordermill.llm.shingles import rare_first_sets
from ordermill.operators.components import connected_components
from ordermill.operators.joins import filter_by_ids, skew_aware_join
from ordermill.storage.folders import checkpoint

# Number of buckets per suffix, with the same boundaries for all suffixes. Each prefix entry stores
# its bucket sizes, so the suffix filter can run before any full set is fetched.
SUFFIX_PARTS = 16
# Approximate number of entries per slice when salting the join on a frequent prefix shingle.
SLICE_ENTRIES = 256


class SimilarPairs(NamedTuple):
    """All similar pairs in a corpus, with identical sets collapsed to one representative."""

    members: DataFrame  # doc_id, n_shingles, representative (the smallest id with the same set)
    pairs: (
        DataFrame  # first_id < second_id (both representatives), n_shared, similarity
    )


def find_similar_pairs(
    documents: DataFrame,
    threshold: float = 0.8,
    n_words: int = 5,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> SimilarPairs:
    """Find all pairs of distinct shingle sets with Jaccard similarity of at least ``threshold``.

    See :func:`find_near_duplicate_groups` for shingling and edge cases. Prefer that function for
    grouping, since n near duplicates of one text produce about n^2 / 2 pairs.
    """
    deduplicated = _deduplicate_by_id(documents, id_col, text_col)
    index = _PrefixIndex.build(deduplicated, threshold, n_words, id_col, text_col)
    singleton_entries = index.entries.withColumn("component", F.col("doc_id"))
    return SimilarPairs(
        index.members, index.verify(index.candidates_across(singleton_entries))
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    threshold: float = 0.8,
    n_words: int = 5,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each integer id with ``n_shingles`` and ``component_id``, its group's smallest id.

    Two documents match if their sets of ``n_words``-word shingles, after ASCII lowercasing, have a
    Jaccard similarity of at least ``threshold``. Groups are the connected components of the
    matches. A text shorter than ``n_words`` is a single shingle. Texts that are null or have no
    words never match, even with each other. Rows are deduplicated by id, keeping the text that
    sorts last. Rows with a null id are excluded and other columns are ignored. Empty input gives
    empty output.
    """
    deduplicated = _deduplicate_by_id(documents, id_col, text_col)
    index = _PrefixIndex.build(deduplicated, threshold, n_words, id_col, text_col)
    return index.groups().withColumnRenamed("doc_id", id_col)


def drop_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    n_words: int = 5,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the full row with the smallest id in each group from :func:`find_near_duplicate_groups`.

    Rows with a null id belong to no group and are always kept.
    """
    deduplicated = _deduplicate_by_id(documents, id_col, text_col)
    groups = _PrefixIndex.build(
        deduplicated, threshold, n_words, id_col, text_col
    ).groups()
    duplicate_ids = groups.where("doc_id != component_id").select(
        F.col("doc_id").alias(id_col)
    )
    return filter_by_ids(deduplicated, checkpoint(duplicate_ids), "left_anti")


@dataclass(frozen=True)
class _PrefixIndex:
    """An index of the distinct shingle sets that could match, with one entry per prefix run."""

    threshold: Fraction
    members: DataFrame
    sets: DataFrame  # doc_id, size, runs, weights
    entries: DataFrame  # run, doc_id, size, rest (suffix size from this run), parts (bucket sizes)

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        threshold: float,
        n_words: int,
        id_col: str,
        text_col: str,
    ) -> "_PrefixIndex":
        if not 0 < threshold <= 1 or n_words < 1:
            raise ValueError(
                "threshold must be above 0 and at most 1, and n_words at least 1"
            )
        min_similarity = Fraction(threshold).limit_denominator(1_000_000)
        texts = documents.select(F.col(id_col).cast("long"), text_col).toDF(
            "doc_id", "text"
        )
        sizes, shared_runs = rare_first_sets(texts.dropna(subset="doc_id"), n_words)

        min_ids = sizes.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
        members = checkpoint(
            skew_aware_join(sizes, min_ids, ["fingerprint"]).selectExpr(
                "doc_id",
                "n_shingles",
                "if(n_shingles = 0, doc_id, first_id) AS representative",
            )
        )
        representatives = members.where("doc_id = representative").selectExpr(
            "doc_id", "n_shingles AS size"
        )
        can_match = _meets_threshold(
            array_sum(F.col("weights")), min_similarity, F.col("size")
        )
        sets = checkpoint(representatives.join(shared_runs, "doc_id").where(can_match))
        schema = "run long, doc_id long, size long, rest long, parts array<int>"
        entries = checkpoint(
            sets.mapInArrow(partial(_build_prefix_entries, min_similarity), schema)
        )
        return cls(min_similarity, members, sets, entries)

    def groups(self) -> DataFrame:
        """Compute connected components, skipping verification of already connected pairs.

        The first pass compares each set only with the hubs of its prefix runs, which connects a
        large cluster of near duplicates in linear time. The second pass runs the full join
        between the resulting components.
        """
        hub_pairs = checkpoint(self.candidates_with_hubs())
        hub_labels = _find_components(self.verify(hub_pairs))
        singleton_entries = self.entries.withColumn("component", F.col("doc_id"))
        labelled = checkpoint(_relabel(singleton_entries, "component", hub_labels))
        new_pairs = self.candidates_across(labelled).join(
            hub_pairs, hub_pairs.columns, "left_anti"
        )
        edges = self.verify(new_pairs).select("first_id", "second_id")
        merged_labels = _find_components(
            _relabel(_relabel(edges, "first_id", hub_labels), "second_id", hub_labels)
        )
        groups = self.members.withColumnRenamed("representative", "component_id")
        return _relabel(
            _relabel(groups, "component_id", hub_labels), "component_id", merged_labels
        )

    def candidates_with_hubs(self) -> DataFrame:
        """Pair each entry with its run's hub, the set with the lowest share of rarer shingles."""
        entries = self.entries.select("run", F.struct("*").alias("x"))
        centrality = F.expr("struct(x.rest / x.size, ~x.doc_id)")
        hubs = entries.groupBy("run").agg(F.max_by("x", centrality).alias("y"))
        return self._filtered(
            skew_aware_join(entries, hubs, ["run"]).where("x.doc_id != y.doc_id")
        )

    def candidates_across(self, entries: DataFrame) -> DataFrame:
        """Generate candidate pairs from entries that share a run but differ in ``component``.

        The join key prevents pairs within a run's largest component from being generated at all.
        The smaller set of a pair uses a shorter prefix and is replicated to every salted slice of
        the larger side.
        """
        component_sizes = entries.groupBy("run", "component").count()
        run_stats = component_sizes.groupBy("run").agg(
            F.expr("max(struct(count, component)).component AS largest"),
            F.ceil(F.sum("count") / SLICE_ENTRIES).alias("slices"),
            F.expr("count(*) > 1 AS is_divided"),
        )
        multi_component = skew_aware_join(
            entries, run_stats.where("is_divided"), ["run"]
        )
        entry = F.struct(*entries.columns)
        in_largest = F.col("component") == F.col("largest")
        smaller = multi_component.where(
            self._suffices(F.col("rest"), 2 * F.col("size"))
        ).select(
            "run",
            entry.alias("x"),
            in_largest.alias("smaller_is_inside"),
            F.expr("explode(sequence(0L, slices - 1)) AS slice"),
        )
        larger = multi_component.select(
            "run",
            entry.alias("y"),
            F.explode(F.array_distinct(F.array(F.lit(False), ~in_largest))).alias(
                "smaller_is_inside"
            ),
            F.expr("pmod(xxhash64(doc_id), slices) AS slice"),
        )
        candidates = smaller.join(larger, ["run", "smaller_is_inside", "slice"])
        is_ordered = F.expr("(x.size, x.doc_id) < (y.size, y.doc_id)")
        return self._filtered(
            candidates.where("x.component != y.component").where(is_ordered)
        )

    def verify(self, pairs: DataFrame) -> DataFrame:
        """Compute each pair's exact Jaccard similarity and keep those that meet the threshold."""
        set_struct = F.struct(
            "size", F.map_from_arrays("runs", "weights").alias("runs")
        )
        for join_key, side in (("first_id", "x"), ("second_id", "y")):
            sets = self.sets.select(
                F.col("doc_id").alias(join_key), set_struct.alias(side)
            )
            pairs = skew_aware_join(pairs, sets, [join_key])
        shared_weights = F.expr(
            "map_values(map_zip_with(x.runs, y.runs, (run, a, b) -> if(a = b, a, 0)))"
        )
        # The generator blocks predicate pushdown, which would compute the intersection twice.
        with_overlap = pairs.withColumn(
            "n_shared", F.explode(F.array(array_sum(shared_weights)))
        )
        overlap = F.col("n_shared")
        size_sum = F.col("x.size") + F.col("y.size")
        return with_overlap.where(self._suffices(overlap, size_sum)).select(
            "first_id",
            "second_id",
            "n_shared",
            (overlap / (size_sum - overlap)).alias("similarity"),
        )

    def _filtered(self, candidates: DataFrame) -> DataFrame:
        """Return the distinct id pairs that pass the length, positional and suffix filters.

        Entries ``x`` and ``y`` belong to the same run, which the bounds assume is the first their
        sets share. A true match may be pruned at a later run, but always passes at the first.
        """
        x, y = F.col("x"), F.col("y")
        size_sum = x["size"] + y["size"]
        length_filter = self._suffices(F.least(x["size"], y["size"]), size_sum)
        positional_filter = self._suffices(F.least(x["rest"], y["rest"]), size_sum)
        suffix_bound = sum(
            F.least(x["parts"][i], y["parts"][i]) for i in range(SUFFIX_PARTS)
        )
        return (
            candidates.where(
                length_filter
                & positional_filter
                & self._suffices(suffix_bound.cast("long"), size_sum)
            )
            .selectExpr("least(x.doc_id, y.doc_id)", "greatest(x.doc_id, y.doc_id)")
            .toDF("first_id", "second_id")
            .distinct()
        )

    def _suffices(self, overlap: Column, size_sum: Column) -> Column:
        return _meets_threshold(overlap, self.threshold, size_sum - overlap)


def _build_prefix_entries(threshold: Fraction, sets: Batches) -> Batches:
    """Emit an entry for each run whose suffix, including the run, can still meet the threshold."""
    for batch in sets:
        runs, weights = (
            batch[name].flatten().to_numpy() for name in ("runs", "weights")
        )
        lengths = batch["runs"].value_lengths().to_numpy()
        ids, sizes = (
            np.repeat(batch[name].to_numpy(), lengths) for name in ("doc_id", "size")
        )
        ends = np.repeat(np.cumsum(lengths), lengths)
        suffix_sizes = _suffix_sums(weights, ends)
        in_prefix = _meets_threshold(suffix_sizes, threshold, sizes)
        bucket_ids = mix64(runs) % SUFFIX_PARTS
        bucket_sizes = (
            _suffix_sums(weights * (bucket_ids == i), ends) for i in range(SUFFIX_PARTS)
        )
        flat_sizes = np.array(
            [bucket[in_prefix] for bucket in bucket_sizes], np.int32
        ).T.ravel()
        yield pa.record_batch(
            {
                "run": runs[in_prefix],
                "doc_id": ids[in_prefix],
                "size": sizes[in_prefix],
                "rest": suffix_sizes[in_prefix],
                "parts": to_list_array(
                    flat_sizes, np.arange(0, len(flat_sizes) + 1, SUFFIX_PARTS)
                ),
            }
        )


def _suffix_sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    prefix_sums = sizes_to_offsets(values)
    return prefix_sums[ends] - prefix_sums[:-1]


def _meets_threshold[T: (Column, np.ndarray)](
    count: T, threshold: Fraction, total: T
) -> T:
    return count * threshold.denominator >= total * threshold.numerator


def _find_components(edges: DataFrame) -> DataFrame:
    endpoints = (
        "greatest(first_id, second_id) AS node",
        "least(first_id, second_id) AS parent",
    )
    return connected_components(edges.selectExpr(*endpoints).distinct())


def _relabel(rows: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each id in ``column`` with the smallest id in its component."""
    joined = skew_aware_join(
        rows, components.withColumnRenamed("node", column), [column], "left"
    )
    return joined.withColumn(column, F.coalesce("parent", column)).drop("parent")


def _deduplicate_by_id(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Keep the row whose text sorts last for each id. Texts are shuffled only if an id repeats."""
    with_id = documents.where(F.col(id_col).isNotNull())
    if with_id.groupBy(F.col(id_col).alias("id")).count().where("count > 1").isEmpty():
        return documents
    rank_col = temp_column_name()
    window = Window.partitionBy(id_col).orderBy(
        F.desc(text_col), F.to_json(F.struct("*"))
    )
    deduplicated = with_id.withColumn(rank_col, F.row_number().over(window)).where(
        F.col(rank_col) == 1
    )
    return deduplicated.drop(rank_col).union(documents.where(F.col(id_col).isNull()))
