"""Train and evaluate fraud models on labelled data."""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.ml.binning import Bins
from riskloom.ml.boosting import (
    bin_sample,
    boost_each,
    boost_with_early_stopping_per_metric,
)
from riskloom.ml.model import FraudModel
from riskloom.ml.preparation import Preparation, pack_inputs
from riskloom.operators.columns import row_keys, with_standard_label
from riskloom.operators.features import get_available_features
from riskloom.operators.frames import with_columns
from riskloom.operators.identity import join_identity, join_identity_keys
from riskloom.operators.metrics import METRICS, measure
from riskloom.operators.oversample import FraudNeighborhood
from riskloom.operators.packed import pack_array, select_packed, unpack_array
from riskloom.operators.sampling import StratifiedSplit, get_target_fraud_count
from riskloom.runtime import cached, run_concurrently, checkpoint_df, spread
from riskloom.schema import COPY, FEATURES, KEY, LABEL, SCORE
from riskloom.settings import FeatureSettings, OversamplingSettings, Settings

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Holdout:
    """A train/validation split with checkpointed, packed ``features``, preprocessed using training statistics only."""

    split: StratifiedSplit
    preparation: Preparation
    packed: DataFrame

    @classmethod
    def of(
        cls, labelled_df: DataFrame, settings: Settings, engineer_features: bool = True
    ) -> "Holdout":
        """Split and preprocess ``labelled_df``, scanning it once into a packed checkpoint that later passes reuse."""
        labelled_df = with_standard_label(labelled_df, settings.columns)
        key_cols = row_keys(labelled_df)
        labelled_df = pack_inputs(spread(labelled_df, *key_cols), settings.cleaning)
        split = StratifiedSplit.fit(labelled_df, settings.split, key_cols)
        train_df = labelled_df.filter(f"NOT {split.is_validation}")
        preparation = Preparation.fit(
            train_df,
            settings.cleaning,
            settings.features if engineer_features else None,
        )
        features_df = with_columns(
            preparation.assemble(labelled_df, [*key_cols, LABEL]),
            is_validation=split.is_validation,
        )
        return cls(split, preparation, checkpoint_df(features_df))

    @property
    def packed_training(self) -> DataFrame:
        return self.packed.filter("NOT is_validation")

    @property
    def rows(self) -> DataFrame:
        """All rows, with their features unpacked into arrays."""
        return unpack_array(self.packed, FEATURES)

    @property
    def training(self) -> DataFrame:
        return self.rows.filter("NOT is_validation")

    @property
    def validation(self) -> DataFrame:
        return self.rows.filter("is_validation")

    def with_features(self, feature_settings: FeatureSettings) -> "Holdout":
        """Return the same split without the engineered features disabled in ``feature_settings``."""
        input_types = self.preparation.input_types
        feature_names = self.preparation.feature_names
        engineered = [
            feature.name
            for feature in get_available_features(input_types, feature_settings)
            if feature.name in feature_names
        ]
        if engineered == self.preparation.engineered:
            return self
        retained_indices = [
            *range(len(input_types)),
            *map(feature_names.index, engineered),
        ]
        packed_df = self.packed.withColumn(
            FEATURES, select_packed([FEATURES], retained_indices)
        )
        return Holdout(
            self.split, replace(self.preparation, engineered=engineered), packed_df
        )

    def synthetic_rows_needed(self, settings: OversamplingSettings) -> int:
        """Return how many synthetic fraud rows the training set needs to reach the target ratio, or 0 if it is met."""
        n_legit, n_fraud = self.split.training_sizes
        return max(0, get_target_fraud_count(n_legit, settings.ratio) - n_fraud)

    def neighborhood(self, k: int) -> FraudNeighborhood:
        """Find nearest neighbours among training fraud rows only, so validation data cannot leak into synthetic rows."""
        return FraudNeighborhood.fit(self.training, k, self.split.keys)


def train(
    holdout: Holdout, settings: Settings, neighborhood: FraudNeighborhood | None = None
) -> FraudModel:
    """Oversample the training set, boost with early stopping on the validation set, and evaluate the model."""
    return train_per_metric(
        holdout, settings, [settings.boosting.stopping_metric], neighborhood
    )[0]


def train_per_metric(
    holdout: Holdout,
    settings: Settings,
    metrics: Iterable[str],
    neighborhood: FraudNeighborhood | None = None,
) -> list[FraudModel]:
    """Equivalent to ``train`` for each early stopping metric in ``metrics``, but shares a single boosting run."""
    settings_by_metric = {
        metric: settings.override(boosting={"stopping_metric": metric})
        for metric in metrics
    }
    train_df = holdout.packed_training
    if n_synthetic := holdout.synthetic_rows_needed(settings.oversampling):
        neighborhood = neighborhood or holdout.neighborhood(
            settings.oversampling.neighbors
        )
        synthetic_df = checkpoint_df(
            pack_array(
                neighborhood.draw(n_synthetic, settings.oversampling.seed), FEATURES
            )
        )
        train_df = train_df.unionByName(synthetic_df, allowMissingColumns=True)
    train_size = sum(holdout.split.training_sizes) + n_synthetic
    val_size = sum(holdout.split.quotas)
    _log.info(
        "training on %d rows, %d of them synthetic; %d are held out",
        train_size,
        n_synthetic,
        val_size,
    )

    models = []
    with cached(
        holdout.packed.filter("is_validation").select(LABEL, FEATURES)
    ) as val_df:
        fits_by_metric = boost_with_early_stopping_per_metric(
            train_df,
            train_size,
            val_df,
            val_size,
            settings.boosting,
            settings_by_metric,
        )
        for metric, run_settings in settings_by_metric.items():
            trees, history = fits_by_metric[metric]
            scored_df = val_df.withColumn(SCORE, trees.probability(packed=True))
            val_metrics = measure(
                scored_df, threshold=settings.decision.threshold, largest_group=val_size
            ).collect()[0]
            results = {
                "n_features": len(holdout.preparation.feature_names),
                "train_size": train_size,
                "val_size": val_size,
                "n_fraud_val": val_metrics.n_fraud,
                "best_round": len(trees.trees),
                **{name: val_metrics[name] for name in METRICS},
            }
            models.append(
                FraudModel(
                    holdout.preparation,
                    trees,
                    run_settings,
                    holdout.split,
                    results,
                    history,
                )
            )
    return models


def train_on_full_data(
    transactions: DataFrame, identity: DataFrame, settings: Settings
) -> FraudModel:
    """Fit a fixed number of trees on all labelled rows, with no validation split or oversampling."""
    return train_each_on_full_data(transactions, identity, [settings])[0]


def train_each_on_full_data(
    transactions: DataFrame, identity: DataFrame, runs: Sequence[Settings]
) -> list[FraudModel]:
    """Equivalent to ``train_on_full_data`` for each of ``runs``, but preprocesses the data only once."""
    if (
        len(
            {
                (
                    run.columns,
                    run.cleaning,
                    run.features,
                    run.boosting.seed,
                    run.boosting.max_bins,
                )
                for run in runs
            }
        )
        != 1
    ):
        raise ValueError(
            "runs that share their rows must agree in columns, cleaning, features, seed and max_bins"
        )
    settings, keep_cols = runs[0], [KEY, COPY, LABEL]
    transactions, boosting = (
        with_standard_label(transactions, settings.columns),
        settings.boosting,
    )

    def prepare_inputs() -> tuple[DataFrame, DataFrame, Preparation]:
        packed_df = pack_inputs(
            spread(transactions, KEY), settings.cleaning, apart=identity.columns
        )
        return packed_df, *run_concurrently(
            packed_df.sparkSession,
            lambda: join_identity(packed_df, identity, number_copies=True),
            lambda: Preparation.fit_joined(
                packed_df, identity, settings.cleaning, settings.features
            ),
        )

    # Sample on the keys alone, so fitting the bins only needs to join the wide rows of the few sampled keys.
    def sample_keys() -> tuple[DataFrame, int]:
        keys_df = join_identity_keys(transactions.select(KEY, LABEL), identity).select(
            keep_cols
        )
        n_rows = keys_df.count()
        return checkpoint_df(bin_sample(keys_df, n_rows, boosting).select(KEY)), n_rows

    (packed_df, joined_df, preparation), (keys_df, n_rows) = run_concurrently(
        transactions.sparkSession, prepare_inputs, sample_keys
    )
    sampled_dfs = (
        df.join(F.broadcast(keys_df), KEY, "left_semi") for df in (packed_df, identity)
    )
    candidates_df = preparation.assemble(
        join_identity(*sampled_dfs, number_copies=True), keep_cols
    )
    bins = Bins.fit(bin_sample(candidates_df, n_rows, boosting), boosting.max_bins)
    ensembles = boost_each(
        preparation.assemble(joined_df, keep_cols),
        n_rows,
        [run.boosting for run in runs],
        bins,
    )
    results = {"n_features": len(preparation.feature_names), "train_size": n_rows}
    return [
        FraudModel(preparation, trees, run, results=dict(results))
        for trees, run in zip(ensembles, runs)
    ]
