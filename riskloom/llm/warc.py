"""A content-addressed web archive for WARC records (ISO 28500).

An archive consists of two tables. ``payloads`` stores deduplicated payloads, keyed by SHA-256 content
address. ``heads`` stores each record's raw header bytes and payload address. Joining them reconstructs
the records byte for byte. Writes check for hash collisions, and reads verify every payload against its
address.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import warc_format as warc
from riskloom.llm.corpus import normalize_pages
from riskloom.llm.workspace import dropping_shuffle_files, write_table
from riskloom.operators.frames import with_pushdown_barrier
from riskloom.operators.skew import salted_join
from riskloom.runtime import checkpoint_df
from riskloom.sources import files

EPOCH = "1970-01-01T00:00:00Z"


def _content_hash(payload: Column | str) -> Column:
    return F.unhex(F.sha2(payload, 256))


@dataclass(frozen=True)
class Archive:
    spark: SparkSession
    path: str

    @classmethod
    def of_records(cls, records_df: DataFrame, path: str) -> "Archive":
        """Archive the binary ``record`` column in the new directory ``path``, keeping duplicates and dropping nulls."""
        split_df = (
            records_df.select("record")
            .dropna()
            .select(*warc.split_headers_and_payload("record"))
        )
        headers_df = split_df.select("head", _content_hash("payload").alias("address"))
        return cls._write(headers_df, split_df.select("payload"), path)

    @classmethod
    def of_pages(
        cls,
        pages_df: DataFrame,
        path: str,
        min_revisit_bytes: int = 0,
        date: str = EPOCH,
    ) -> "Archive":
        """Archive one record per page in the new directory ``path``, with the UTF-8 HTML as its payload.

        Among pages with identical payloads of at least ``min_revisit_bytes``, the smallest ``page_id`` gets a
        response record and the rest get revisit records. Null HTML becomes an empty payload, and a null URL
        becomes ``urn:page:<page_id>``. Rows with a null ID are dropped and the rest are deduplicated by ID.
        Empty input produces an empty archive.
        """
        payloads_df = normalize_pages(pages_df).select(
            "page_id", "url", F.col("html").cast("binary").alias("payload")
        )
        metadata_df = checkpoint_df(
            payloads_df.select(
                "page_id",
                warc.target_uri("url", "page_id").alias("uri"),
                F.length("payload").alias("n_bytes"),
                warc.sha1_base32("payload").alias("digest"),
                _content_hash("payload").alias("address"),
            )
        )
        originals_df = (
            metadata_df.filter(F.col("n_bytes") >= min_revisit_bytes)
            .groupBy("address")
            .agg(F.min("page_id").alias("first"))
        )
        refers_to = F.nullif("first", "page_id")
        headers_df = salted_join(
            metadata_df, originals_df, "address", ["page_id"], "left"
        ).select(
            warc.build_capture_headers(
                *map(F.col, ("page_id", "uri", "n_bytes", "digest")), refers_to, date
            ).alias("head"),
            F.when(refers_to.isNull(), F.col("address"))
            .otherwise(_content_hash(F.lit(b"")))
            .alias("address"),
        )
        return cls._write(headers_df, payloads_df.select("payload"), path)

    @classmethod
    def _write(
        cls, headers_df: DataFrame, payloads_df: DataFrame, path: str
    ) -> "Archive":
        deduplicated_df = payloads_df.distinct().select(
            _content_hash("payload").alias("address"), "payload"
        )
        stored_df = write_table(deduplicated_df, f"{path}/payloads")
        if stored_df.groupBy("address").count().filter("count > 1").count():
            raise ValueError("two different payloads have the same SHA-256 digest")
        write_table(headers_df, f"{path}/heads")
        return cls(headers_df.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Archive":
        if not files.is_complete(spark, f"{path}/heads"):
            raise FileNotFoundError(f"{path} holds no complete archive")
        return cls(spark, path)

    def heads(self) -> DataFrame:
        return self.spark.read.schema("head binary, address binary").parquet(
            f"{self.path}/heads"
        )

    def payloads(self) -> DataFrame:
        return self.spark.read.schema("address binary, payload binary").parquet(
            f"{self.path}/payloads"
        )

    def _with_payload(self, df: DataFrame, salt_col: str) -> DataFrame:
        joined_df = salted_join(df, self.payloads(), "address", [salt_col], "left")
        payload = F.coalesce("payload", F.lit(b""))
        integrity_error = F.raise_error(
            F.concat(F.lit("missing or damaged payload "), F.hex("address"))
        )
        return joined_df.withColumn(
            "payload",
            F.when(_content_hash(payload) == F.col("address"), payload).otherwise(
                integrity_error
            ),
        )

    def records(self) -> DataFrame:
        """Reconstruct the original records. Reading fails if a payload is missing or corrupt."""
        return self._with_payload(self.heads(), "head").select(
            F.concat("head", "payload").alias("record")
        )

    def pages(self) -> DataFrame:
        """Return ``page_id``, ``url`` and ``html`` for every response and revisit, ready for text extraction.

        A revisit resolves to the payload of the response it references, or to null HTML if that response is
        not in the archive. A missing page ID falls back to a hash of the headers. Payloads are decoded as
        UTF-8, replacing invalid bytes with U+FFFD. Reading fails if a payload is missing or corrupt.
        """
        page_id = F.coalesce(
            warc.header("head", warc.PAGE_ID_FIELD).try_cast("long"), F.xxhash64("head")
        )
        captures_df = checkpoint_df(
            self.heads().select(
                page_id.alias("page_id"),
                warc.header("head", "WARC-Target-URI").alias("url"),
                warc.header("head", "WARC-Type").alias("record_type"),
                warc.header("head", "WARC-Record-ID").alias("record_id"),
                warc.header("head", "WARC-Refers-To").alias("original_id"),
                "address",
            )
        )
        responses_df = captures_df.filter("record_type = 'response'")
        originals_df = responses_df.groupBy(
            F.col("record_id").alias("original_id")
        ).agg(F.min("address").alias("address"))
        revisits_df = captures_df.filter("record_type = 'revisit'").drop("address")
        resolved_df = responses_df.unionByName(
            salted_join(revisits_df, originals_df, "original_id", ["page_id"], "left")
        )
        resolved_df = checkpoint_df(resolved_df.select("page_id", "url", "address"))

        matched_df = self._with_payload(
            resolved_df.filter("address IS NOT NULL"), "page_id"
        )
        unmatched_df = resolved_df.filter("address IS NULL").select("page_id", "url")
        decoded_df = matched_df.select(
            "page_id",
            "url",
            F.make_valid_utf8(F.col("payload").cast("string")).alias("html"),
        )
        return decoded_df.unionByName(unmatched_df, allowMissingColumns=True)


def list_captures(records_df: DataFrame) -> DataFrame:
    """Extract metadata from each record's raw bytes, resolving revisits to the record that holds their payload.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest`` (base32 SHA-1), ``record_type``,
    ``refers_to`` (a page ID) and ``target_uri``. Missing fields are null, as are the size and digest
    of a revisit whose original is missing.
    """
    split_df = with_pushdown_barrier(
        records_df.select("record"), whole="record"
    ).select(*warc.split_headers_and_payload("whole"))
    metadata_df = split_df.select(
        warc.header("head", "WARC-Record-ID").alias("record_id"),
        warc.header("head", "WARC-Refers-To").alias("original_id"),
        warc.header("head", warc.PAGE_ID_FIELD).try_cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        warc.sha1_base32("payload").alias("payload_digest"),
        warc.header("head", "WARC-Type").alias("record_type"),
        F.lit(None).cast("long").alias("refers_to"),
        warc.header("head", "WARC-Target-URI").alias("target_uri"),
    )
    with dropping_shuffle_files(records_df.sparkSession):
        metadata_df = checkpoint_df(metadata_df)
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    non_revisits_df = metadata_df.filter(~is_revisit)
    original = F.min(
        F.struct(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest")
    )
    originals_df = non_revisits_df.groupBy(F.col("record_id").alias("original_id")).agg(
        original.alias("original")
    )
    revisits_df = salted_join(
        metadata_df.filter(is_revisit),
        originals_df,
        "original_id",
        ["record_id"],
        "left",
    )
    resolved_df = revisits_df.select(
        "page_id", "record_type", "target_uri", "original.*"
    )
    return non_revisits_df.drop("record_id", "original_id").unionByName(resolved_df)
