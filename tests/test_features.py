import math

import pytest

from riskloom.operators.features import get_available_features, engineer_features
from riskloom.schema import TRANSACTION_FIELDS
from riskloom.settings import FeatureSettings

NAN, INF = math.nan, math.inf


def check(spark, schema, output_cols, cases):
    """Assert that the engineered ``output_cols`` match for each ``(inputs, expected)`` pair in ``cases``."""
    df = spark.createDataFrame(
        [(index, *inputs) for index, (inputs, _) in enumerate(cases)],
        f"place int, {schema}",
    )
    actual = (
        engineer_features(df).orderBy("place").select(*output_cols.split()).collect()
    )
    assert [tuple(row) for row in actual] == [
        pytest.approx(expected) for _, expected in cases
    ]


def test_calendar_features(spark):
    cases = [
        ((0.0,), (0, 4, 1, 12, 0, 1)),
        ((21599.9,), (5, 4, 1, 12, 0, 1)),
        ((21600.0,), (6, 4, 1, 12, 0, 0)),
        ((79199.0,), (21, 4, 1, 12, 0, 0)),
        ((79200.0,), (22, 4, 1, 12, 0, 1)),
        ((86400.0,), (0, 5, 2, 12, 1, 1)),
        ((-0.5,), (23, 3, 30, 11, 0, 1)),
        ((2678400.0,), (0, 0, 1, 1, 0, 1)),
        *(
            ((invalid_value,), (0, 0, 0, 0, 0, 0))
            for invalid_value in (None, NAN, INF, -INF, 1e300)
        ),
    ]
    check(
        spark,
        "transactiondt double",
        "tx_hour tx_dayofweek tx_day tx_month tx_is_weekend tx_is_night",
        cases,
    )


def test_amount_features(spark):
    cases = [
        ((0.125,), (math.log(1.125), 12, 0)),
        ((0.375,), (math.log(1.375), 38, 0)),
        ((19.999,), (math.log(20.999), 100, 0)),
        ((100.0,), (math.log(101), 0, 1)),
        ((-1.0,), (0, 0, 1)),
        ((-1.25,), (0, 75, 0)),
        *(((invalid_value,), (0, 0, 0)) for invalid_value in (None, NAN, INF)),
    ]
    check(
        spark, "transactionamt double", "tx_amt_log tx_amt_cents tx_amt_is_round", cases
    )


def test_email_domain_features(spark):
    cases = [
        (("Gmail.com", "gmail.com"), (1, 0, 1, 0, 0)),
        (("live.example", "live.example"), (1, 0, 1, 0, 1)),
        ((" gmail.com", "my.ANONYMOUS.org"), (0, 0, 0, 1, 0)),
        ((None, None), (0, 0, 0, 0, 1)),
        (("anonymous.com", None), (1, 1, 0, 0, 0)),
    ]
    output_cols = "p_email_is_top p_email_is_anonymous r_email_is_top r_email_is_anonymous email_domain_match"
    check(spark, "p_emaildomain string, r_emaildomain string", output_cols, cases)


def test_card_and_frequency_features(spark):
    cases = [
        ((10.0, 4.0, 2.0, 5.0), (2.5, 14, 0.5, 2.5, 3)),
        ((10.0, 0.0, 0.0, 5.0), (0, 10, 0.5, 0, 3)),
        ((10.0, None, NAN, INF), (0, 0, 0, 0, 3)),
        ((0.0, 1.0, 1.0, 1.0), (0, 1, 0, 1, 2)),
        ((-0.0, 1.0, 1.0, 1.0), (0, 1, 0, 1, 2)),
        ((NAN, 1.0, 1.0, 1.0), (0, 0, 0, 1, 0)),
    ]
    output_cols = (
        "card1_card2_ratio card1_card2_sum amt_card1_ratio amt_card5_ratio card1_freq"
    )
    check(
        spark,
        "card1 double, card2 double, card5 double, transactionamt double",
        output_cols,
        cases,
    )


@pytest.mark.parametrize(
    "switches, count",
    [({}, 21), ({"time": False}, 15), ({"email": False}, 16), ({"card": False}, 17)],
)
def test_settings_toggle_feature_groups(switches, count):
    assert (
        len(get_available_features(TRANSACTION_FIELDS, FeatureSettings(**switches)))
        == count
    )


def test_skips_features_with_missing_input_columns(spark):
    assert engineer_features(spark.range(1)).columns == ["id"]
