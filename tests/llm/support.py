"""Helpers for building small test corpora. All texts and pages here are synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

# Column names that the operators also use, for testing name collisions.
CONFLICTING_COLUMNS = (
    "key bucket slot page link keep_id kept count score label _salt _salts shard arc position load piece start length"
    " ids sequence_id offset anchor stretch unique carried removed n_words n_removed token tokens tree size digest"
    " component_id fingerprint _term host part row address payload"
).split()

EDGE_CASE_TEXTS = {
    -(2**62): "a negative id",
    1: None,
    2: "",
    3: " \t\n ",
    4: "one",
    5: "Zürich 東京 🙂 é́ no break \x00 \x01 <|endoftext|>",
    6: "tie tie tie",
    7: "tie tie tie",
    8: "la " * 300,
    2**62: " ".join(f"w{i % 7919}x{i % 13}" for i in range(30_000)),
}


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(
    rng: random.Random, n_words: int, vocab_size: int = 5000
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(n_words)]


def make_docs_df(spark, texts):
    """Create a documents DataFrame from a ``{doc_id: text}`` dict or ``(doc_id, text)`` pairs."""
    ids, values = list(zip(*(texts.items() if isinstance(texts, dict) else texts))) or (
        (),
        (),
    )
    return spark.createDataFrame(
        pa.table(
            {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(values, pa.string())}
        )
    )


def make_noisy_docs_df(spark, texts=EDGE_CASE_TEXTS):
    """Create a documents DataFrame from ``texts`` plus noise that should not affect results.

    Adds a duplicate row, lower-precedence rows for an existing ID, a null ID and conflicting column names.
    """
    rows = [
        *texts.items(),
        (6, texts[6]),
        (4, "zzz sorts later"),
        (4, None),
        (None, texts[6]),
    ]
    return make_docs_df(spark, rows).selectExpr(
        "*", *(f"'clash' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def make_pages_df(spark, rows):
    """Create a pages DataFrame from ``(page_id, url, html)`` rows and add columns with conflicting names."""
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return pages_df.selectExpr(
        "*", *(f"'clash' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def read_stored_texts(data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
