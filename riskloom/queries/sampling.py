"""Queries that split, sample and oversample the labelled transactions."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.sqltext import literal
from riskloom.operators import sampling
from riskloom.operators.columns import nans_to_null
from riskloom.operators.frames import with_columns
from riskloom.operators.neighbors import nearest_neighbors
from riskloom.operators.oversample import finite_point, smote
from riskloom.operators.projection_forest import approximate_neighbors
from riskloom.schema import FEATURES, KEY, LABEL, TRANSACTION_FIELDS, numeric_fields
from riskloom.sources.tables import read_table

BASELINE_SAMPLE_ROWS = 10_000
JITTERED_COLUMNS = ("transactionamt", "dist1", "dist2", "c1", "d1", "v111", "v258")


def _read_labelled_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "train_transaction")


def _read_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_labelled_transactions(spark, data_dir).selectExpr(
        KEY, LABEL, f"{finite_point(numeric_fields(TRANSACTION_FIELDS))} AS {FEATURES}"
    )


def _read_fraud_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        _read_feature_vectors(spark, data_dir)
        .filter(f"{LABEL} = 1")
        .selectExpr(f"{KEY} AS id", f"{FEATURES} AS point")
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 80/20 split that preserves the class proportions exactly."""
    labels = _read_labelled_transactions(spark, data_dir).select(KEY, LABEL)
    return sampling.StratifiedSplit.fit(labels).transform(labels)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and weight of each class at every training stage."""
    return sampling.class_balance(_read_labelled_transactions(spark, data_dir))


def minority_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each fraud row's five nearest fraud neighbors over all numeric fields, excluding the row itself."""
    return nearest_neighbors(_read_fraud_vectors(spark, data_dir)).withColumnRenamed(
        "id", KEY
    )


def approx_minority_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run approximate kNN (k=5) on the fraud rows, with enough random projection trees to reach 96% recall."""
    return approximate_neighbors(
        _read_fraud_vectors(spark, data_dir)
    ).neighbors.withColumnRenamed("id", KEY)


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all labelled rows plus enough synthetic fraud rows to reach a 1:10 fraud-to-legitimate ratio."""
    return smote(_read_feature_vectors(spark, data_dir))


def sample_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic uniform sample of exactly 10,000 training rows as a lightweight monitoring baseline."""
    transactions = _read_labelled_transactions(spark, data_dir).select(
        KEY, LABEL, "transactiondt", "transactionamt"
    )
    sample_df, sample_size = sampling.sample_exactly(transactions, BASELINE_SAMPLE_ROWS)
    return with_columns(nans_to_null(sample_df), sample_size=literal(sample_size))


def jitter_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add small Gaussian noise to selected numeric columns to test the sensitivity of monitoring and scoring."""
    return sampling.jitter(
        _read_labelled_transactions(spark, data_dir).select(
            KEY, LABEL, *JITTERED_COLUMNS
        ),
        JITTERED_COLUMNS,
    )
