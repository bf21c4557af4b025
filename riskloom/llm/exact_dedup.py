"""Exact deduplication using an extendible hash index on shared storage (Fagin et al., 1979).

Two texts are duplicates if they match after each run of ASCII whitespace is collapsed to one space.
Each text is keyed by its hash. The key's leading bits select a directory slot, the slot points to a
bucket, and buckets are range-partitioned across tasks. Hash collisions are chained and resolved by
comparing the full text. All processing runs in the JVM.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.corpus import documents, collapse_whitespace
from riskloom.llm.workspace import Workspace, write_table
from riskloom.operators.skew import find_hot_keys, salted_join, with_salt
from riskloom.runtime import (
    hint_shuffle_join,
    checkpoint_with_metrics,
    num_shuffle_partitions,
    checkpoint_df,
)
from riskloom.sources import files

# The directory is broadcast, so cap it at about a million slots. At this depth, buckets may exceed their capacity.
MAX_DEPTH = 20

_ENTRY_SCHEMA = """bucket long, key long, page int, link int, doc_id long, first_id long, n_copies long,
              text_sha256 string, text string, paged int"""


def _with_hash_key(docs: DataFrame, key_bits: int) -> DataFrame:
    """Normalise the text and add ``key``, its hash masked to the leading ``key_bits`` bits."""
    normalized = documents(docs).withColumn("text", collapse_whitespace("text"))
    return normalized.withColumn(
        "key", F.xxhash64("text").bitwiseAND(-(1 << (64 - key_bits)))
    )


def _key_prefix(depth: int) -> Column:
    return F.shiftright(F.shiftrightunsigned("key", 64 - MAX_DEPTH), MAX_DEPTH - depth)


def _compute_buckets(keys: DataFrame, capacity: int) -> DataFrame:
    """Return each bucket's ``local_depth`` and ``prefix`` after splitting all overflowing buckets.

    The result is independent of insertion order, so all splits are computed at once: a bucket is a
    child of an overflowing prefix that does not overflow itself. The index starts with two buckets.
    """
    max_depth_counts = keys.groupBy(_key_prefix(MAX_DEPTH).alias("cell")).count()
    prefix_counts = (
        max_depth_counts.withColumn(
            "local_depth", F.explode(F.sequence(F.lit(1), F.lit(MAX_DEPTH - 1)))
        )
        .groupBy(
            "local_depth",
            F.expr(f"shiftright(cell, {MAX_DEPTH} - local_depth)").alias("prefix"),
        )
        .agg(F.sum("count").alias("n_keys"))
    )
    root = keys.sparkSession.range(1, numPartitions=1).selectExpr(
        "0 AS local_depth", "id AS prefix"
    )
    split_prefixes = root.union(
        prefix_counts.filter(F.col("n_keys") > capacity).drop("n_keys")
    )
    child_prefixes = split_prefixes.selectExpr(
        "local_depth + 1", "explode(array(2 * prefix, 2 * prefix + 1))"
    )
    return child_prefixes.toDF(*split_prefixes.columns).subtract(split_prefixes)


def _build_directory(buckets: DataFrame, depth: int) -> DataFrame:
    """Map the ``2 ** depth`` directory slots to buckets, with ``2 ** (depth - local_depth)`` slots per bucket."""
    depth_diff = f"{depth} - local_depth"
    first_slot = f"shiftleft(prefix, {depth_diff})"
    last_slot = f"shiftleft(prefix + 1, {depth_diff}) - 1"
    return buckets.selectExpr(
        f"explode(sequence({first_slot}, {last_slot})) AS slot",
        f"{first_slot} AS bucket",
        "local_depth",
    )


def _build_bucket_chains(salted: DataFrame, depth: int) -> DataFrame:
    """Repartition rows by bucket, then sort each key's texts into a collision chain to identify duplicates.

    Hot keys are salted into overflow pages, which are assigned to subsequent partitions.
    """
    n_partitions = num_shuffle_partitions(salted.sparkSession)
    partition_id = (
        (F.shiftright(F.col("bucket") * n_partitions, depth) + F.col("_salt"))
        % n_partitions
    ).cast("int")
    chain_window = Window.partitionBy("owner", "key", "_salt").orderBy("text")
    duplicate_window = chain_window.rangeBetween(Window.currentRow, Window.currentRow)
    chained = (
        salted.withColumn("owner", partition_id)
        .repartitionById(n_partitions, "owner")
        .withColumns(
            {
                "link": F.dense_rank().over(chain_window),
                "first_id": F.min("doc_id").over(duplicate_window),
                "n_copies": F.count("*").over(duplicate_window),
            }
        )
    )
    return chained.selectExpr(
        *("bucket", "key", "_salt AS page", "link", "doc_id", "first_id", "n_copies"),
        "sha2(text, 256) AS text_sha256",
        "if(doc_id = first_id, text, NULL) AS text",
        "int(_salts > 1) AS paged",
    )


@dataclass(frozen=True)
class HashIndex:
    """A persisted hash index with one entry per document. Each distinct text is stored once per page."""

    spark: SparkSession
    path: str
    depth: int
    key_bits: int

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, bucket_capacity: int = 512, key_bits: int = 64
    ) -> "HashIndex":
        """Index ``docs`` in a new folder at ``path``, splitting buckets that exceed ``bucket_capacity`` keys."""
        if bucket_capacity < 1 or not 1 <= key_bits <= 64:
            raise ValueError(
                "bucket_capacity must be positive, and key_bits between 1 and 64"
            )
        keyed = _with_hash_key(docs, key_bits)
        key_counts, key_metrics = checkpoint_with_metrics(
            keyed.groupBy("key").count(), n_rows="coalesce(sum(count), 0)"
        )
        buckets, bucket_metrics = checkpoint_with_metrics(
            _compute_buckets(key_counts, bucket_capacity), depth="max(local_depth)"
        )
        index = cls(docs.sparkSession, path, bucket_metrics["depth"], key_bits)
        write_table(
            _build_directory(buckets, index.depth).coalesce(1), f"{path}/directory"
        )

        salted = with_salt(
            index._with_bucket(keyed),
            find_hot_keys(key_counts, "key", key_metrics["n_rows"]),
            "key",
            ["doc_id"],
        )
        write_table(
            _build_bucket_chains(salted, index.depth), f"{path}/entries", "paged"
        )
        files.create_record_atomically(
            index.spark,
            f"{path}/index.json",
            {"depth": index.depth, "key_bits": key_bits},
        )
        return index

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "HashIndex":
        return cls(spark, path, **files.read_json_record(spark, f"{path}/index.json"))

    def directory(self) -> DataFrame:
        """Return each ``slot`` with its ``bucket`` and ``local_depth``. A bucket's id is its first slot."""
        return self.spark.read.schema(
            "slot long, bucket long, local_depth int"
        ).parquet(f"{self.path}/directory")

    def entries(self) -> DataFrame:
        return self.spark.read.schema(_ENTRY_SCHEMA).parquet(f"{self.path}/entries")

    def _with_bucket(self, keyed: DataFrame) -> DataFrame:
        slots = F.broadcast(self.directory().select("slot", "bucket"))
        return (
            keyed.withColumn("slot", _key_prefix(self.depth))
            .join(slots, "slot", "left")
            .drop("slot")
        )

    def _paged_texts(self) -> DataFrame:
        """Merge the duplicate groups of hot keys across overflow pages. A key has at most a few pages per task."""
        text_window = Window.partitionBy("key", "text")
        aggregates = {
            "first_id": F.min("first_id").over(text_window),
            "n_copies": F.sum("n_copies").over(text_window),
        }
        return (
            self.entries()
            .filter("paged = 1 AND text IS NOT NULL")
            .withColumns(aggregates)
        )

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each indexed document."""
        join_keys = ["key", "page", "link"]
        paged = (
            self.entries()
            .filter("paged = 1")
            .select(*join_keys, "doc_id", "text_sha256")
        )
        merged = paged.join(
            hint_shuffle_join(
                self._paged_texts().select(*join_keys, "first_id", "n_copies")
            ),
            join_keys,
        )
        all_entries = merged.unionByName(
            self.entries().filter("paged = 0").select(merged.columns)
        )
        return all_entries.selectExpr(
            "doc_id",
            "first_id AS keep_id",
            "n_copies AS group_size",
            "doc_id = first_id AS kept",
            "text_sha256",
        )

    def lookup(self, docs: DataFrame) -> DataFrame:
        """Return each ``doc_id`` in ``docs`` with the ``keep_id`` of the matching indexed text, or null if none."""
        indexed_texts = (
            self.entries()
            .filter("paged = 0")
            .unionByName(self._paged_texts())
            .filter("doc_id = first_id")
        )
        join_keys = ["key", "bucket", "text"]
        probes = self._with_bucket(_with_hash_key(docs, self.key_bits))
        joined = salted_join(
            probes,
            indexed_texts.select(*join_keys, "first_id"),
            join_keys,
            ["doc_id"],
            "left",
        )
        return joined.selectExpr("doc_id", "first_id AS keep_id")


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return ``HashIndex.groups`` from a temporary index, marking each group's smallest ``doc_id`` as kept.

    Null and empty texts match each other, but not whitespace-only text. Rows with a null id are
    dropped, rows with the same id are counted once, and empty input returns no rows.
    """
    with Workspace(docs.sparkSession) as workspace:
        return checkpoint_df(HashIndex.build(docs, workspace.new_path()).groups())
