"""Run the operators with production settings on a data directory's ``documents``, ``labels`` and ``pages`` tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.corpus import documents, collapse_whitespace
from riskloom.llm.exact_dedup import find_exact_duplicates
from riskloom.llm.html_extraction import extract_main_text
from riskloom.llm.jaccard_join import find_near_duplicates
from riskloom.llm.packing import tokenize_and_split, assign_to_sequences
from riskloom.llm.piece_scan import PieceCodec
from riskloom.llm.sharding import HashRing, assign_shards
from riskloom.llm.substring_dedup import remove_duplicate_substrings
from riskloom.llm.toxicity import ToxicityModel
from riskloom.llm.warc import Archive, list_captures
from riskloom.llm.workspace import Workspace
from riskloom.runtime import hint_shuffle_join, checkpoint_df, spread
from riskloom.sources.tables import read_table

N_SHARDS = 24
TOXICITY_THRESHOLD = 0.7
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 0
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file. ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "documents"), "doc_id")


def is_held_out() -> Column:
    """Return a predicate for the holdout set: the third of documents whose labels are excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return ToxicityModel.fit(read_table(spark, data_dir, "documents"), train_labels)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest id and the size of each document's duplicate group, comparing whitespace-normalized text."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each page as a WARC record, then read the archive back and list its captures."""
    with Workspace(spark) as workspace:
        archive = Archive.of_pages(
            read_table(spark, data_dir, "pages"), workspace.new_path()
        )
        return list_captures(archive.records())


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and a checksum of its token ids."""
    pieces = tokenize_and_split(
        read_documents(spark, data_dir),
        resolve_tokenizer_path(PACKING_TOKENIZER),
        END_OF_DOCUMENT,
    )
    return assign_to_sequences(
        checkpoint_df(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards whose row counts differ by at most one. Identical texts share a ring position."""
    docs = documents(read_table(spark, data_dir, "documents"))
    assignments = assign_shards(docs, HashRing(N_SHARDS), key="text")
    doc_stats = docs.selectExpr(
        "doc_id", "octet_length(text) + 8L AS size", "crc32(text) AS text_crc32"
    )
    return doc_stats.join(hint_shuffle_join(assignments), "doc_id").selectExpr(
        *doc_stats.columns,
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
        "home_shard"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = spread(read_table(spark, data_dir, "pages"), "page_id")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    scores = fit_toxicity_model(spark, data_dir).score(read_documents(spark, data_dir))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and the SHA-256 of the decoded text."""
    codec = PieceCodec(spark, resolve_tokenizer_path(SENTENCEPIECE_MODEL))
    encoded = codec.encode(read_documents(spark, data_dir), round_trip=True)
    return encoded.selectExpr(
        "doc_id",
        "ids",
        "bigint(size(ids)) AS n_tokens",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that duplicate an earlier 20-word passage, and hash the remaining text."""
    deduplicated_hash = F.sha2(F.trim(collapse_whitespace("text")), 256).alias(
        "kept_sha256"
    )
    return remove_duplicate_substrings(read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", deduplicated_hash
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components by Jaccard similarity of at least 0.8 on five-word shingles."""
    return find_near_duplicates(read_documents(spark, data_dir)).groups
