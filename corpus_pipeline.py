"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the output of the previous one. All stages but the last preserve their input columns,
regardless of name. Rows with a null ``doc_id`` are dropped, rows are deduplicated by ``doc_id``, null
text is treated as an empty string, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.sqltext import quote
from riskloom.llm.corpus import deduplicate_by_key
from riskloom.llm.exact_dedup import find_exact_duplicates
from riskloom.llm.jaccard_join import find_near_duplicates
from riskloom.llm.packing import pack_documents
from riskloom.llm.queries import (
    END_OF_DOCUMENT,
    PACKING_TOKENIZER,
    TOXICITY_THRESHOLD,
    resolve_tokenizer_path,
    fit_toxicity_model,
)
from riskloom.llm.substring_dedup import remove_duplicate_substrings
from riskloom.llm.workspace import Workspace, write_table
from riskloom.runtime import (
    broadcast_if_small,
    checkpoint_with_count,
    new_scratch_path,
    spread,
)
from riskloom.sources.tables import read_table

_BROADCAST_BYTES_PER_ID = 32


def _drop_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    ids, n_ids = checkpoint_with_count(rejected.select("doc_id"))
    filtered = deduplicate_by_key(docs).join(
        broadcast_if_small(ids, _BROADCAST_BYTES_PER_ID * n_ids), "doc_id", "left_anti"
    )
    return filtered.select(*map(quote, docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity classifier trained on the labelled documents in ``sf_dir``."""
    scores = fit_toxicity_model(spark, sf_dir).score(spread(docs, "doc_id"))
    return _drop_rejected(docs, scores.filter(F.col("score") >= TOXICITY_THRESHOLD))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by whitespace-normalised text, keeping the smallest ``doc_id``."""
    return _drop_rejected(docs, find_exact_duplicates(docs).filter("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% Jaccard similarity on five-word shingles), keeping each group's smallest ``doc_id``."""
    return _drop_rejected(
        docs,
        find_near_duplicates(spread(docs, "doc_id")).groups.filter(
            "doc_id != component_id"
        ),
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of 20 or more words, keeping the first occurrence, and update ``n_chars``.

    Documents that consist entirely of duplicate passages are dropped.
    """
    extra_cols = [name for name in docs.columns if name not in ("doc_id", "text")]
    cleaned = remove_duplicate_substrings(
        spread(docs, "doc_id"), carry=extra_cols
    ).filter("n_removed = 0 OR n_removed < n_words")
    columns = {
        name: F.col("carried")[name] if name in extra_cols else F.col(name)
        for name in docs.columns
    }
    if "n_chars" in columns:
        new_length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(F.col("n_removed") > 0, new_length).otherwise(
            columns["n_chars"]
        )
    return cleaned.select(*(column.alias(name) for name, column in columns.items()))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and its position in a 2,048-token sequence."""
    scratch_dir = new_scratch_path(spark, "pieces")
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER)
    packed = pack_documents(
        spread(docs, "doc_id"), scratch_dir, tokenizer_path, END_OF_DOCUMENT
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return packed.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materialising each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, packing_stage) = STAGES
    with Workspace(spark) as workspace:
        for _, stage in cleaning_stages:
            docs = workspace.store(stage(spark, docs, sf_dir))
        return write_table(
            packing_stage(spark, docs, sf_dir), new_scratch_path(spark, "sequences")
        )
