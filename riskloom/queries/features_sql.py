"""DuckDB SQL equivalents of the feature queries."""

from riskloom.functions.payment import TOP_EMAIL_DOMAINS
from riskloom.operators.features import FEATURE_CATALOGUE, FREQUENCY_COLUMNS
from riskloom.queries.cleaning_sql import impute_and_encode_sql
from riskloom.queries.common_sql import JOINED_TRAIN, NAN_TO_NULL, format_columns
from riskloom.schema import FIELDS, TRANSACTION_FIELDS, numeric_fields, text_fields

_ENGINEERED_FEATURE_NAMES = [feature.name for feature in FEATURE_CATALOGUE]
_TRANSACTION_TIMESTAMP = "try(TIMESTAMP '2017-12-01' + to_microseconds(floor(transactiondt)::BIGINT * 1000000))"


def _finite_or_zero_sql(expr: str) -> str:
    return f"if(isfinite({expr}), {expr}, 0)"


def engineered(source: str, frequency_source: str) -> str:
    """Build a subquery that adds all engineered features to ``source``.

    Frequency encodings use value counts from ``frequency_source``.
    """
    frequency_joins = " ".join(
        f"""LEFT JOIN (SELECT {name} AS {name}_value, count(*) AS {name}_rows FROM {frequency_source}
                       WHERE NOT isnan({name}) GROUP BY 1) ON {name} = {name}_value"""
        for name in FREQUENCY_COLUMNS
    )
    email_template = f"""
        if(regexp_replace(lower({{0}}_emaildomain), '[.]example$', '.com') IN {TOP_EMAIL_DOMAINS}, 1, 0)
            AS {{0}}_email_is_top,
        if(lower({{0}}_emaildomain) LIKE '%anonymous%', 1, 0) AS {{0}}_email_is_anonymous"""
    return f"""(
        SELECT payments.*,
               coalesce(hour(moment), 0)::INT AS tx_hour,
               coalesce(isodow(moment) - 1, 0)::INT AS tx_dayofweek,
               coalesce(day(moment), 0)::INT AS tx_day,
               coalesce(month(moment), 0)::INT AS tx_month,
               if(isodow(moment) >= 6, 1, 0) AS tx_is_weekend,
               if(hour(moment) NOT BETWEEN 6 AND 21, 1, 0) AS tx_is_night,
               {_finite_or_zero_sql("ln(if(transactionamt > -1, 1 + transactionamt, 1))")} AS tx_amt_log,
               {_finite_or_zero_sql("round_even(fraction * 100, 0)")} AS tx_amt_cents,
               if(fraction = 0, 1, 0) AS tx_amt_is_round,
               {format_columns("coalesce({0}_rows, 0) AS {0}_freq", FREQUENCY_COLUMNS)},
               {format_columns(email_template, "pr")},
               if(p_emaildomain IS NOT DISTINCT FROM r_emaildomain, 1, 0) AS email_domain_match,
               {_finite_or_zero_sql("card1 / nullif(card2, 0)")} AS card1_card2_ratio,
               {_finite_or_zero_sql("card1 + card2")} AS card1_card2_sum,
               {_finite_or_zero_sql("transactionamt / nullif(card1, 0)")} AS amt_card1_ratio,
               {_finite_or_zero_sql("transactionamt / nullif(card5, 0)")} AS amt_card5_ratio
        FROM (SELECT *, {_TRANSACTION_TIMESTAMP} AS moment, transactionamt - floor(transactionamt) AS fraction
              FROM {source}) AS payments
        {frequency_joins})"""


def _impute_feature_inputs_sql(source: str) -> str:
    """Build a subquery that imputes the feature input columns of ``source``.

    Numeric columns use medians from the joined training data; string columns use ``'unknown'``.
    """
    input_columns = dict.fromkeys(
        name for feature in FEATURE_CATALOGUE for name in feature.inputs
    )
    median_exprs = format_columns(
        f"median({NAN_TO_NULL}) AS median_{{0}}", numeric_fields(input_columns)
    )
    numeric_exprs = format_columns(
        f"coalesce({NAN_TO_NULL}, median_{{0}}) AS {{0}}", numeric_fields(input_columns)
    )
    string_exprs = format_columns(
        "coalesce({0}, 'unknown') AS {0}", text_fields(input_columns)
    )
    return f"(SELECT raw.* REPLACE ({numeric_exprs}, {string_exprs}) FROM {source} AS raw, (SELECT {median_exprs} FROM {JOINED_TRAIN}))"


def model_input_sql(source: str, passthrough_columns: str) -> str:
    """Build a query that returns ``passthrough_columns`` and the feature vector for each raw row of ``source``."""
    engineered_sql = f"""(
        SELECT *, [{format_columns("{0}::DOUBLE", _ENGINEERED_FEATURE_NAMES)}] AS derived
        FROM {engineered(_impute_feature_inputs_sql(source), _impute_feature_inputs_sql(JOINED_TRAIN))})"""
    return f"""
        SELECT {passthrough_columns}, list_transform(cleaned || derived, lambda x: coalesce(x, 0)) AS features
        FROM {impute_and_encode_sql(engineered_sql, passthrough_columns + ", derived", FIELDS)}"""


ENGINEER_FEATURES = f"""
    SELECT transactionid, {format_columns("{0}", _ENGINEERED_FEATURE_NAMES)} FROM {engineered("train_transaction", "train_transaction")}"""

FREQUENCY_ENCODE = f"""
    SELECT transactionid, card1_freq, addr1_freq, addr2_freq
    FROM {engineered("test_transaction", "train_transaction")}"""

BUILD_TRAINING_TABLE = model_input_sql(
    f"(SELECT *, isfraud AS label FROM {JOINED_TRAIN})", "transactionid, label"
)

_NUMERIC_FIELDS = numeric_fields(TRANSACTION_FIELDS)

ALIGN_FEATURES = f"""
    WITH latest AS (
        SELECT model_version, list_transform(feature_names, lambda name: list_position({_NUMERIC_FIELDS}, name)) AS places
        FROM model_versions WHERE stage IN ('None', 'Staging', 'Production') ORDER BY model_version::INT DESC LIMIT 1)
    SELECT transactionid, model_version,
           list_transform(places, lambda place: coalesce(nullif(numbers[place], 'NaN'::DOUBLE), 0)) AS features
    FROM (SELECT transactionid, [{format_columns("{0}", _NUMERIC_FIELDS)}] AS numbers FROM test_transaction), latest"""

_ZERO_FILLED = f"""(
    SELECT * REPLACE (coalesce(transactiondt, 0) AS transactiondt, coalesce(transactionamt, 0) AS transactionamt,
                      coalesce(productcd, 'unknown') AS productcd)
    FROM {_impute_feature_inputs_sql(JOINED_TRAIN)})"""

FRAUD_RATE_BY_SEGMENT = f"""
    SELECT productcd, tx_is_night, p_email_is_anonymous, count(*) AS n_rows, sum(isfraud)::BIGINT AS n_fraud,
           avg(isfraud) AS fraud_rate, avg(transactionamt) AS mean_amount
    FROM {engineered(_ZERO_FILLED, "train_transaction")} GROUP BY ALL"""
