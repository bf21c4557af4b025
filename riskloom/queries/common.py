"""Data loading and output formatting helpers shared by the queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.sqltext import names, quote
from riskloom.ml.registry import ModelRegistry
from riskloom.ml.training import train_on_full_data
from riskloom.operators.identity import join_identity
from riskloom.operators.requests import parse_requests
from riskloom.plans.score import deduplicate_requests
from riskloom.runtime import new_scratch_path, spread
from riskloom.schema import KEY
from riskloom.settings import Settings
from riskloom.sources.tables import read_table

# A lightweight model for queries that exercise scoring rather than training.
LIGHT_MODEL_SETTINGS = Settings().override(
    boosting={"n_estimators": 10, "max_depth": 4, "learning_rate": 0.1}
)


def dataset(
    spark: SparkSession, data_dir: str, name: str
) -> tuple[DataFrame, DataFrame]:
    """Read the transaction and identity tables of the ``train`` or ``test`` dataset."""
    return read_table(spark, data_dir, f"{name}_transaction"), read_table(
        spark, data_dir, f"{name}_identity"
    )


def load_joined_dataset(
    spark: SparkSession, data_dir: str, name: str, number_duplicates: bool = False
) -> DataFrame:
    transactions, identity = dataset(spark, data_dir, name)
    return join_identity(spread(transactions, KEY), identity, number_duplicates)


def load_baseline_and_current(
    spark: SparkSession, data_dir: str
) -> dict[str, DataFrame]:
    return {
        "baseline": read_table(spark, data_dir, "train_transaction"),
        "current": read_table(spark, data_dir, "prediction_log"),
    }


def load_parsed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_requests(
        deduplicate_requests(read_table(spark, data_dir, "predict_requests"))
    )


def create_registry_with_model(spark: SparkSession, data_dir: str) -> ModelRegistry:
    """Create a registry whose version 1 is a lightweight model trained on all labelled rows."""
    registry = ModelRegistry(spark, new_scratch_path(spark, "registry"))
    registry.register(
        train_on_full_data(*dataset(spark, data_dir, "train"), LIGHT_MODEL_SETTINGS)
    )
    return registry


def pack_column_groups(df: DataFrame, **groups: Sequence[str]) -> DataFrame:
    """Pack groups of columns into trailing array columns to keep very wide results readable."""
    packed_columns = {name for group in groups.values() for name in group}
    other_columns = (quote(name) for name in df.columns if name not in packed_columns)
    return df.selectExpr(
        *other_columns,
        *(f"array({names(group)}) AS {name}" for name, group in groups.items()),
    )
