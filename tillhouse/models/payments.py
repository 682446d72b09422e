"""Predict payment failures from features available at checkout."""

from datetime import date
from math import log

from pyspark.sql import DataFrame

from tillhouse.functions.dates import MICROS_PER_DAY, MICROS_PER_HOUR, midnight_literal
from tillhouse.functions.sql import named_exprs
from tillhouse.models.linear import fit
from tillhouse.operators.joins import sample_keys, join_dimension
from tillhouse.operators.rows import filter_not_null
from tillhouse.schemas import PAYMENT_FAILED_FILTER, PAYMENT_SUCCESS_FILTER
from tillhouse.scratch import materialize

# Pseudo-counts used to smooth per-method and per-hour failure rates towards the overall rate.
PRIOR_ATTEMPTS = {"method": 20, "hour": 200}


def _extract_attempt_features(orders: DataFrame) -> DataFrame:
    """Extract features of successful and failed payments, binning amounts in steps of about 10%."""
    return filter_not_null(
        orders.filter(f"{PAYMENT_SUCCESS_FILTER} OR {PAYMENT_FAILED_FILTER}"),
        "created_at",
    ).select(
        "booking_id",
        "session_id",
        "created_at",
        "payment_method",
        *named_exprs(
            method="xxhash64(payment_method)",
            hour=f"pmod(unix_micros(created_at), {MICROS_PER_DAY}) DIV {MICROS_PER_HOUR}",
            log_amount="if(total_amount > 0, floor(10 * ln(total_amount)) / 10, NULL)",
            failed=PAYMENT_FAILED_FILTER,
        ),
    )


def _find_retried_sessions(attempts: DataFrame) -> DataFrame:
    """Return the first attempt time of each session with retries. Payment status is not used."""
    return materialize(
        attempts.groupBy("session_id")
        .agg(*named_exprs(opened_at="min(created_at)", closed_at="max(created_at)"))
        .filter("opened_at < closed_at")
        .drop("closed_at")
    )


def predict_failure_risk(orders: DataFrame, cutoff: date) -> DataFrame:
    """Predict the failure `probability` of each successful or failed payment from the cutoff on.

    The logistic model uses the amount, a retry flag, and the failure log-odds of the payment method
    and the hour of day. Attempts with identical features and outcome are pre-aggregated, so training
    runs on weighted combinations instead of individual orders.
    """
    attempts = _extract_attempt_features(orders)
    sample = _extract_attempt_features(sample_keys(orders))
    retried_sessions = _find_retried_sessions(attempts)
    history, holdout = (
        join_dimension(
            attempts.filter(period_filter),
            retried_sessions,
            "session_id",
            sample=sample,
        ).selectExpr("*", "(created_at > opened_at) IS TRUE AS is_retry")
        for period_filter in (
            f"created_at < {midnight_literal(cutoff)}",
            f"created_at >= {midnight_literal(cutoff)}",
        )
    )
    grouped = history.groupBy(*PRIOR_ATTEMPTS, "is_retry", "log_amount", "failed")
    training = counts = materialize(
        grouped.agg(*named_exprs(times="count(*)", failures="count_if(failed)"))
    )
    failure_rate, median_log_amount = counts.selectExpr(
        "coalesce((sum(failures) + 1) / (sum(times) + 2), 0.5)",
        "coalesce(percentile(log_amount, 0.5, times), 0)",
    ).first()
    features = ["is_retry", f"coalesce(log_amount, {median_log_amount}D)"]
    for factor, pseudo_count in PRIOR_ATTEMPTS.items():
        failures = f"sum(failures) + {pseudo_count * failure_rate}D"
        successes = f"sum(times - failures) + {pseudo_count * (1 - failure_rate)}D"
        log_odds = {f"{factor}_odds": f"ln(({failures}) / ({successes}))"}
        target_encoding = counts.groupBy(factor).agg(*named_exprs(**log_odds))
        training = training.join(target_encoding, factor)
        holdout = join_dimension(holdout, target_encoding, factor, sample=sample)
        features.append(
            f"coalesce({factor}_odds, {log(failure_rate / (1 - failure_rate))}D)"
        )
    probability = fit(training, features, "failed", weight="times", logistic=True)
    return holdout.selectExpr(
        "booking_id",
        "created_at",
        "payment_method",
        "failed",
        f"{probability} AS probability",
    )
