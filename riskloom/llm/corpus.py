"""Input normalisation shared by all operators: one row per id and no null text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Skip single spaces, so only the few whitespace runs that need replacing are matched.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Drop rows with a null ``key`` and keep the first row per key, ordered by ``order_col`` with nulls last.

    The duplicate check reads only the key column, so full rows are not shuffled when keys are already unique.
    """
    df = df.filter(F.col(key).isNotNull())
    if df.groupBy(key).count().filter("count > 1").count() == 0:
        return df
    sort_key = F.struct(F.isnull(order_col), order_col, F.to_json(F.struct("*")))
    packed = df.select(key, F.struct("*").alias("row"), sort_key.alias("preference"))
    return (
        packed.groupBy(key)
        .agg(F.min_by("row", "preference").alias("row"))
        .select("row.*")
    )


def null_to_empty(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)


def documents(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Apply the package's input rules and select ``doc_id``, ``text`` and ``extra_cols``."""
    return deduplicate_by_key(docs).select(
        F.col("doc_id").cast("long"), null_to_empty("text"), *extra_cols
    )


def normalize_pages(pages: DataFrame) -> DataFrame:
    """Apply the package's input rules and select ``page_id``, ``url`` (nullable) and ``html``."""
    deduplicated = deduplicate_by_key(
        pages.select("page_id", "url", "html"), "page_id", "html"
    )
    return deduplicated.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        null_to_empty("html"),
    )


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of ASCII whitespace with a single space, without trimming."""
    return F.regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " ")
