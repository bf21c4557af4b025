"""Exact Jaccard similarity self-join on word shingles, using signature trees.

A single tree over the corpus would prune nothing, because its upper nodes' bitmaps would be all ones.
Documents are therefore distributed over a forest so that every similar pair shares at least one tree:

1. A prefilter counts a prefix of each document's shingles and prunes documents with too many unique ones.
2. The remaining documents are deduplicated to one representative per distinct set.
3. Similar sets share one of their rarest shingles (the prefix filter of Chaudhuri et al., 2006). Each
   shingle is assigned to the tree of the first document containing it, and each set to the trees of
   its rarest shingles. Widely shared passages have frequent shingles, so they generate no candidates.
4. Dual traversal of each tree finds the links, verifying unpruned pairs by comparing their sets.

No step introduces false negatives. Each shingle is represented by a token, a 64-bit hash of its words.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.batches import (
    lengths_to_offsets,
    list_array,
    concat_ranges,
    slice_batches,
)
from riskloom.llm.corpus import documents
from riskloom.llm.signature_forest import SignatureForest
from riskloom.llm.words import Words, span_hashes
from riskloom.llm.workspace import Workspace, dropping_shuffle_files
from riskloom.operators.skew import find_hot_keys, salted_join
from riskloom.runtime import hint_shuffle_join, checkpoint_with_metrics, checkpoint_df

# Extra prefix length the prefilter checks beyond the standard prefix filter. At a threshold of 0.8, this prunes
# documents that share up to a third of their shingles with others, whether by chance or through common passages.
_PREFILTER_MARGIN = Fraction(1, 5)


@dataclass(frozen=True)
class NearDuplicates:
    """Connected components and edges of the near-duplicate graph.

    ``groups`` contains every ``doc_id`` with its ``n_shingles`` and ``component_id``, the smallest id in
    its component. ``links`` pairs a ``doc_id`` with a smaller ``other_id``: each document with its
    representative (the first document with an identical set), and similar representatives with each other.
    """

    groups: DataFrame
    links: DataFrame


def shingle_sets(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's sorted, distinct tokens, and the token count per text."""
    words = Words.of(pc.ascii_lower(texts))
    widths = np.minimum(words.counts, n_words)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    starts = concat_ranges(words.bounds[:-1], counts)
    tokens = span_hashes(
        words.hashes(), starts, starts + np.repeat(widths, counts)
    ).view(np.int64)
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        tokens[start:end].sort()
    is_first = np.ones(len(tokens) + 1, bool)
    is_first[1:-1] = tokens[1:] != tokens[:-1]
    is_first[offsets] = True
    distinct_indices = np.flatnonzero(is_first[:-1])
    return tokens[distinct_indices], np.diff(distinct_indices.searchsorted(offsets))


def _ceil_multiply(sizes: np.ndarray, fraction: Fraction) -> np.ndarray:
    return -(-sizes * fraction.numerator // fraction.denominator)


def _prefilter_sets(docs: DataFrame, n_words: int, threshold: Fraction) -> DataFrame:
    """Return ``doc_id`` and ``size`` for every set, plus ``tokens`` and ``digest`` for sets that pass the prefilter.

    A set of ``n`` tokens shares at least ``ceil(threshold * n)`` with any similar set, so its sorted prefix of
    ``n - ceil(threshold * n) + k`` tokens includes the ``k`` lowest shared ones. Since ``k`` grows with ``n``
    and a similar set cannot be much smaller, a known minimum of those tokens must also be in another prefix.
    """

    def compute_prefix_lengths(sizes: np.ndarray) -> np.ndarray:
        return (
            sizes
            - _ceil_multiply(sizes, threshold)
            + _ceil_multiply(sizes, threshold * _PREFILTER_MARGIN)
        )

    def extract_prefixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            tokens, sizes = shingle_sets(batch["text"], n_words)
            lengths = compute_prefix_lengths(sizes)
            prefixes = list_array(
                lengths_to_offsets(lengths),
                tokens[concat_ranges(lengths_to_offsets(sizes)[:-1], lengths)],
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "lowest": prefixes})

    def build_candidate_sets(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            tokens, sizes = shingle_sets(batch["text"], n_words)
            n_shared = (
                compute_prefix_lengths(sizes) - batch["n_own"].fill_null(0).to_numpy()
            )
            is_candidate = (sizes > 0) & (
                n_shared >= _ceil_multiply(sizes, threshold**2 * _PREFILTER_MARGIN)
            )
            tokens, offsets = tokens[
                np.repeat(is_candidate, sizes)
            ], lengths_to_offsets(sizes * is_candidate)
            digests = [
                xxhash.xxh3_128_digest(tokens[start:end]) if start < end else None
                for start, end in pairwise(offsets.tolist())
            ]
            columns = [
                batch["doc_id"],
                sizes,
                pa.array(digests, pa.binary()),
                list_array(offsets, tokens),
            ]
            yield pa.record_batch(columns, ["doc_id", "size", "digest", "tokens"])

    unique_token_counts = (
        docs.mapInArrow(extract_prefixes, "doc_id long, lowest array<long>")
        .select("doc_id", F.explode("lowest").alias("token"))
        .groupBy("token")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n"))
        .filter("n = 1")
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_own"))
    )
    docs_with_counts = docs.join(
        hint_shuffle_join(unique_token_counts), "doc_id", "left"
    )
    return docs_with_counts.mapInArrow(
        build_candidate_sets,
        "doc_id long, size long, digest binary, tokens array<long>",
    )


def _assign_to_trees(
    sets: DataFrame, n_tokens: int, threshold: Fraction, workspace: Workspace
) -> DataFrame:
    """Return each set's ``tree`` assignments with ``reach``, its suffix length from that tree's first token.

    Tokens are ordered by frequency, then by tree. Two similar sets are both assigned to the tree of
    their first common token, where each set's ``reach`` is an upper bound on their overlap.
    """
    tokens = sets.select(
        "doc_id", F.size("tokens").alias("size"), F.explode("tokens").alias("token")
    )
    token_counts = tokens.groupBy("token").agg(
        F.count("*").alias("count"), F.min("doc_id").alias("tree")
    )
    shared_tokens = workspace.store(token_counts.filter("count > 1"))
    suffix_window = Window.partitionBy("doc_id").orderBy(
        F.desc("count"), F.desc("tree")
    )
    return (
        salted_join(
            tokens,
            shared_tokens,
            "token",
            ["doc_id"],
            hot=find_hot_keys(shared_tokens, "token", n_tokens),
        )
        .groupBy("doc_id", "size", "count", "tree")
        .agg(F.count("*").alias("n"))
        .withColumn("reach", F.sum("n").over(suffix_window))
        .filter(
            F.col("reach") * threshold.denominator
            >= F.col("size").cast("long") * threshold.numerator
        )
        .groupBy("doc_id", "size", "tree")
        .agg(F.max("reach").alias("reach"))
    )


def _count_links(representative_map: DataFrame, links: DataFrame) -> DataFrame:
    """Count the other documents with an identical or similar set for each representative (``other_id``)."""
    group_sizes = representative_map.groupBy("other_id").count()
    self_links = representative_map.filter("doc_id = other_id")
    adjacency = links.union(links.select("other_id", "doc_id")).union(self_links)
    joined = salted_join(adjacency, group_sizes, "other_id", ["doc_id"])
    return joined.groupBy(F.col("doc_id").alias("other_id")).agg(
        (F.sum("count") - 1).alias("n_links")
    )


def find_near_duplicates(
    docs: DataFrame,
    n_words: int = 5,
    threshold: float = 0.8,
    block_size: int = 64,
    every_link: bool = False,
) -> NearDuplicates:
    """Link documents whose sets of ``n_words``-word shingles have a Jaccard similarity of at least ``threshold``.

    Text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``n_words`` words forms
    one shingle. Null and empty texts have no shingles and are never linked. Rows with a null id are
    dropped, rows with the same id are counted once, and empty input returns no rows. Trees with more
    than ``block_size`` sets are split across tasks, which does not affect the components.

    A cluster of near duplicates has quadratically many links, so by default only enough are returned to span
    each component. ``every_link`` returns all links between representatives and adds ``n_links`` to the groups.
    """
    if (
        n_words < 1
        or block_size < 1
        or not (0 < threshold <= 1 and math.isclose(threshold, round(threshold, 4)))
    ):
        raise ValueError(
            "n_words and block_size must be positive, and threshold in (0, 1] with at most 4 decimals"
        )
    exact_threshold = Fraction(round(threshold * 10_000), 10_000)
    with Workspace(docs.sparkSession) as workspace, dropping_shuffle_files(
        docs.sparkSession
    ):
        prefiltered = workspace.store(
            _prefilter_sets(documents(docs), n_words, exact_threshold)
        )
        candidates = prefiltered.filter("digest IS NOT NULL").select(
            "doc_id", "size", "digest"
        )
        min_ids = candidates.groupBy("digest").agg(F.min("doc_id").alias("other_id"))
        representative_map, metrics = checkpoint_with_metrics(
            salted_join(candidates, min_ids, "digest", ["doc_id"]).drop("digest"),
            n_tokens="coalesce(sum(if(doc_id = other_id, size, 0)), 0)",
        )
        representatives = hint_shuffle_join(
            representative_map.filter("doc_id = other_id").select("doc_id")
        )
        sets = (
            prefiltered.filter("digest IS NOT NULL")
            .select("doc_id", "tokens")
            .join(representatives, "doc_id")
        )
        sets = workspace.store(sets)
        forest = SignatureForest(
            _assign_to_trees(sets, metrics["n_tokens"], exact_threshold, workspace),
            sets,
            exact_threshold,
            block_size,
        )
        links, components = (
            forest.every_link() if every_link else forest.spanning_links()
        )

        representative_map = representative_map.select("doc_id", "other_id")
        doc_components = salted_join(
            representative_map,
            components.toDF("other_id", "component_id"),
            "other_id",
            ["doc_id"],
            "left",
        )
        columns = [
            "doc_id",
            "size AS n_shingles",
            "coalesce(component_id, other_id, doc_id) AS component_id",
        ]
        if every_link:
            doc_components = salted_join(
                doc_components,
                _count_links(representative_map, links),
                "other_id",
                ["doc_id"],
            )
            columns.append("coalesce(n_links, 0) AS n_links")
        groups = (
            prefiltered.select("doc_id", "size")
            .join(hint_shuffle_join(doc_components), "doc_id", "left")
            .selectExpr(*columns)
        )
        return NearDuplicates(
            checkpoint_df(groups),
            links.distinct().union(representative_map.filter("doc_id != other_id")),
        )
