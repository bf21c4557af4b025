"""Feature engineering for payments: time, amount, frequency, email domain and card features."""

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame

from riskloom.functions import payment
from riskloom.functions.sqltext import quote
from riskloom.operators.counts import value_counts
from riskloom.operators.encode import FrequencyEncoder, build_frequency_table
from riskloom.runtime import checkpoint_df
from riskloom.settings import FeatureSettings

FREQUENCY_COLUMNS = ("card1", "addr1", "addr2")


class Feature(NamedTuple):
    """A feature definition.

    ``expression`` builds SQL from the input columns. It is None for frequency features, which use a lookup table.
    """

    name: str
    group: str
    inputs: tuple[str, ...]
    expression: Callable[..., str] | None = None

    def sql(self) -> str:
        return self.expression(*map(quote, self.inputs))


FEATURE_CATALOGUE = (
    Feature("tx_hour", "time", ("transactiondt",), payment.hour),
    Feature("tx_dayofweek", "time", ("transactiondt",), payment.weekday),
    Feature("tx_day", "time", ("transactiondt",), payment.day_of_month),
    Feature("tx_month", "time", ("transactiondt",), payment.month),
    Feature("tx_is_weekend", "time", ("transactiondt",), payment.is_weekend),
    Feature("tx_is_night", "time", ("transactiondt",), payment.is_night),
    Feature("tx_amt_log", "amount", ("transactionamt",), payment.log_amount),
    Feature("tx_amt_cents", "amount", ("transactionamt",), payment.cents),
    Feature("tx_amt_is_round", "amount", ("transactionamt",), payment.is_whole),
    *(
        Feature(f"{column}_freq", "frequency", (column,))
        for column in FREQUENCY_COLUMNS
    ),
    Feature("p_email_is_top", "email", ("p_emaildomain",), payment.is_top_domain),
    Feature(
        "p_email_is_anonymous", "email", ("p_emaildomain",), payment.is_anonymous_domain
    ),
    Feature("r_email_is_top", "email", ("r_emaildomain",), payment.is_top_domain),
    Feature(
        "r_email_is_anonymous", "email", ("r_emaildomain",), payment.is_anonymous_domain
    ),
    Feature(
        "email_domain_match",
        "email",
        ("p_emaildomain", "r_emaildomain"),
        payment.is_same,
    ),
    Feature("card1_card2_ratio", "card", ("card1", "card2"), payment.ratio),
    Feature("card1_card2_sum", "card", ("card1", "card2"), payment.total),
    Feature("amt_card1_ratio", "card", ("transactionamt", "card1"), payment.ratio),
    Feature("amt_card5_ratio", "card", ("transactionamt", "card5"), payment.ratio),
)


def get_available_features(
    columns: Iterable[str], settings: FeatureSettings = FeatureSettings()
) -> list[Feature]:
    """Return the enabled features whose inputs are all in ``columns``."""
    columns = set(columns)
    return [
        f
        for f in FEATURE_CATALOGUE
        if getattr(settings, f.group, True) and columns.issuperset(f.inputs)
    ]


def get_features_by_name(*names: str) -> list[Feature]:
    features_by_name = {feature.name: feature for feature in FEATURE_CATALOGUE}
    return [features_by_name[name] for name in names]


def get_frequency_columns(features: Iterable[Feature]) -> list[str]:
    """Return the input columns of the frequency-encoded features in ``features``."""
    return [feature.inputs[0] for feature in features if feature.expression is None]


def fit_frequency_encoder(
    df: DataFrame, columns: Iterable[str] = FREQUENCY_COLUMNS
) -> FrequencyEncoder:
    return FrequencyEncoder(
        checkpoint_df(build_frequency_table(value_counts(df, columns)))
    )


def add_features(
    df: DataFrame, features: list[Feature], encoder: FrequencyEncoder | None = None
) -> DataFrame:
    """Append ``features`` in order. If a frequency ``encoder`` is needed and none is given, fit one on ``df``."""
    feature_names = [feature.name for feature in features]
    passthrough = [name for name in df.columns if name not in feature_names]
    if frequency_cols := get_frequency_columns(features):
        df = (encoder or fit_frequency_encoder(df, frequency_cols)).transform(
            df, frequency_cols
        )
    feature_exprs = (
        f"{feature.sql()} AS {feature.name}" if feature.expression else feature.name
        for feature in features
    )
    return df.selectExpr(*map(quote, passthrough), *feature_exprs)


def engineer_features(
    df: DataFrame,
    settings: FeatureSettings = FeatureSettings(),
    encoder: FrequencyEncoder | None = None,
) -> DataFrame:
    """Append all enabled features, skipping those with missing input columns."""
    return add_features(df, get_available_features(df.columns, settings), encoder)
