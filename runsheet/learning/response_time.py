"""Predict response times using only features available at dispatch."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runsheet.functions.syntax import exprs, case_when, literal
from runsheet.functions.text import non_blank
from runsheet.mart.star import interval_seconds, with_unit_code
from runsheet.sources.scratch import ScratchFolder

MAX_RESPONSE_SECONDS = 3_600

# Categorical factors in fitting order, all non-null. The unit is deliberately excluded: a
# per-unit effect would absorb the performance differences that the benchmark measures.
FACTORS = {
    "area": f"substring_index({non_blank('scene_postal_code', '')}, '-', 1)",
    "conditions": (
        f"concat({non_blank('response_mode_to_scene', '')}, '/', hour(unit_dispatch_time) DIV 6)"
    ),
}
# Pseudo-count of zero-residual reports used to shrink each effect towards zero.
PRIOR_REPORTS = 2
# Confidence interval half-width. Set wide to allow for multiple comparisons over hundreds of units.
STANDARD_ERRORS = 3


def predict_response_times(
    reports: DataFrame, cutoff: date, scratch: ScratchFolder, keep: str = "pcr_number"
) -> DataFrame:
    """Train on calls dispatched before ``cutoff`` and predict those dispatched on or after it.

    Log response time is modelled as a global mean plus one effect per factor, each fitted to the
    residuals of the previous ones. Response times are approximately log-normal, so this estimates
    the median. Effects are stored in one table per factor, so factors can have any cardinality.
    """
    calls = reports.selectExpr(
        keep,
        f"{interval_seconds('response')} AS actual_seconds",
        f"unit_dispatch_time < {literal(cutoff)} AS is_training",
        *(f"{expression} AS {factor}" for factor, expression in FACTORS.items()),
    ).filter(f"actual_seconds <= {MAX_RESPONSE_SECONDS}")
    stats = scratch.keep(
        calls.filter("is_training")
        .groupBy(*FACTORS)
        .agg(*exprs("count(*) AS reports", "sum(log1p(actual_seconds)) AS log_total"))
    )
    [[global_mean]] = stats.selectExpr("sum(log_total) / sum(reports)").collect()
    intercept = f"double({literal(global_mean)}) AS fitted"
    stats = stats.selectExpr("*", intercept)
    holdout = calls.filter("NOT is_training").selectExpr("*", intercept)

    for factor in FACTORS:
        effect = f"sum(log_total - reports * fitted) / (sum(reports) + {PRIOR_REPORTS}) AS effect"
        effects = scratch.keep(stats.groupBy(factor).agg(*exprs(effect)))
        stats = _add_effects(stats, effects, factor)
        holdout = _add_effects(holdout, effects, factor)

    clamped = f"least(greatest(expm1(fitted), 0), {MAX_RESPONSE_SECONDS})"
    return holdout.selectExpr(
        keep,
        "actual_seconds",
        f"IF(fitted IS NULL, NULL, {clamped}) AS expected_seconds",
    )


def benchmark_units(predictions: DataFrame, units: DataFrame) -> DataFrame:
    """Estimate each unit's actual-to-expected response time ratio, with a confidence interval.

    Within-unit variance is pooled across all units, so even a unit with one call gets an interval.
    A unit is labelled slower or faster only if its interval excludes 1.
    """
    residual = "log1p(actual_seconds) - log1p(expected_seconds)"
    by_unit = with_unit_code(predictions, units).groupBy("unit_code")
    by_unit = by_unit.agg(
        *exprs(
            "count(*) AS calls",
            f"avg({residual}) AS excess",
            f"var_pop({residual}) AS variance",
        )
    )
    pooled_variance = (
        "try_divide(sum(calls * variance) OVER (), sum(calls - 1) OVER ())"
    )
    margin = f"{STANDARD_ERRORS} * sqrt({pooled_variance} / calls) AS margin"
    standing_cases = [("excess > margin", "'slower'"), ("excess < -margin", "'faster'")]
    return by_unit.selectExpr("*", margin).selectExpr(
        "unit_code",
        "calls",
        "exp(excess) AS ratio_to_expected",
        "exp(excess - margin) AS ratio_low",
        "exp(excess + margin) AS ratio_high",
        f"{case_when(standing_cases, literal('as_expected'))} AS standing",
    )


def _add_effects(df: DataFrame, effects: DataFrame, factor: str) -> DataFrame:
    joined = df.join(effects, factor, "left")
    return joined.withColumn("fitted", F.expr("fitted + coalesce(effect, 0)")).drop(
        "effect"
    )
