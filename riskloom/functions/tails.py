"""Tail probabilities of test statistics, as SQL expressions."""

# Smaller probabilities are reported as 0.
MIN_P_VALUE = 1e-12


def _clamp_probability(probability: str) -> str:
    """Clamp a probability to [0, 1], evaluating its expression only once."""
    clamped = f"CASE WHEN _p < {MIN_P_VALUE}D THEN 0D WHEN _p > 1 THEN 1D ELSE _p END"
    return f"transform(array({probability}), _p -> {clamped})[0]"


def _log_gamma(a: str) -> str:
    """Compute log-gamma using Stirling's series at ``a + 16`` for accuracy, then the recurrence back to ``a``."""
    z = f"({a} + 16)"
    series = f"1 / (12 * {z}) - 1 / (360 * pow({z}, 3)) + 1 / (1260 * pow({z}, 5)) - 1 / (1680 * pow({z}, 7))"
    shift_correction = (
        f"aggregate(sequence(0, 15), 0D, (_sum, _k) -> _sum + ln({a} + _k))"
    )
    return f"(({z} - 0.5D) * ln({z}) - {z} + ln(2 * pi()) / 2 + {series} - {shift_correction})"


def _upper_gamma(a: str, x: str) -> str:
    """Compute the regularised upper incomplete gamma function Q(a, x) for positive ``x``.

    Uses a power series for ``x < a + 1`` and Legendre's continued fraction otherwise. Both are
    evaluated backwards from the last term and converge in O(sqrt(a)) terms.
    """
    terms = f"sequence(200 + CAST(12 * sqrt({a}) AS INT), 1, -1)"
    scale = f"exp({a} * ln({x}) - {x} - {_log_gamma(a)})"
    series = f"aggregate({terms}, 1D, (_rest, _k) -> 1 + _rest * {x} / ({a} + _k))"
    fraction = f"aggregate({terms}, 0D, (_rest, _k) -> _k * ({a} - _k) / ({x} - {a} + 2 * _k + 1 + _rest))"
    return f"if({x} < {a} + 1, 1 - {scale} * {series} / {a}, {scale} / ({x} - {a} + 1 + {fraction}))"


def chi_square_tail(statistic: str, dof: str) -> str:
    """Return the chi-square upper-tail probability, or 1 if there are no degrees of freedom."""
    tail = _clamp_probability(_upper_gamma(f"(({dof}) / 2D)", f"(({statistic}) / 2D)"))
    return f"CASE WHEN ({statistic}) IS NULL THEN NULL WHEN {statistic} <= 0 OR {dof} < 1 THEN 1D ELSE {tail} END"


def two_sided_normal_tail(z: str) -> str:
    return chi_square_tail(f"pow({z}, 2)", "1")


def kolmogorov_tail(t: str) -> str:
    """Return the asymptotic Kolmogorov upper-tail probability. Below 1, the theta-function form converges faster."""
    alternating = f"aggregate(sequence(1, 8), 0D, (_sum, _k) -> _sum - pow(-1, _k) * exp(-2 * pow(_k * ({t}), 2)))"
    theta = f"aggregate(sequence(1, 15, 2), 0D, (_sum, _k) -> _sum + exp(-pow(_k * pi() / ({t}), 2) / 8))"
    return _clamp_probability(
        f"CASE WHEN {t} <= 0 THEN 1D WHEN {t} < 1 THEN 1 - sqrt(2 * pi()) / ({t}) * {theta} ELSE 2 * {alternating} END"
    )
