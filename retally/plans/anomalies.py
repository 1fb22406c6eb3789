"""Anomaly scoring of transactions against the same customer's other transactions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retally.functions.clock import DAY_MS, HOUR_MS
from retally.operators.lookup import salted_join
from retally.operators.running import with_previous
from retally.scratch import materialize

_HOURS_PER_DAY = DAY_MS // HOUR_MS
_MIN_VARIANCE = 0.01
# Customers often pay twice in a row, so one short gap is weaker evidence than its probability suggests.
_PACE_WEIGHT = 0.7
# Most customers' amounts have one sign, so a few of their own transactions outweigh the population prior.
_SIGN_PRIOR_FRACTION = 0.05


def score_transactions(valid_df: DataFrame, prior_weight: float = 5.0) -> DataFrame:
    """Compute an ``anomaly_score`` for every transaction; higher scores are more anomalous.

    The score sums four negative log-likelihood terms, derived from:

    - ``amount_z``: the z-score of the log-scaled absolute amount.
    - ``sign_share``: the fraction of the customer's transactions with the same sign.
    - ``timing_share``: the fraction in the same or an adjacent hour of the UTC day.
    - ``pace_chance``: the probability of an inter-arrival time this short at the customer's usual rate.

    Profiles are leave-one-out, so an outlier does not bias its own baseline. Each profile is
    smoothed with a population prior worth ``prior_weight`` transactions, which also serves as the
    baseline for new customers.
    """
    log_amount = F.col("size")
    hour = F.col("hour")
    is_outflow = F.col("amount") < 0
    features_df = materialize(_with_transaction_features(valid_df))
    aggregates = {
        "sizes": F.sum(log_amount),
        "squares": F.sum(log_amount * log_amount),
        "paid_out": F.count_if(is_outflow),
        "gaps": F.zeroifnull(F.sum("gap_ms")),
    }
    hourly_counts = F.array(
        *[F.count_if(hour == h) for h in range(_HOURS_PER_DAY)]
    ).alias("hours")
    agg_columns = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    profiles_df = materialize(
        features_df.groupBy("customer").agg(
            F.count("*").alias("count"), hourly_counts, *agg_columns
        )
    )

    def mean_per_transaction(total: Column) -> Column:
        return F.coalesce(F.sum(total) / F.sum("count"), F.lit(0.0))

    population_means = profiles_df.agg(
        F.array(
            *[mean_per_transaction(F.col("hours")[h]) for h in range(_HOURS_PER_DAY)]
        ).alias("hours"),
        *[mean_per_transaction(F.col(name)).alias(name) for name in aggregates],
    ).first()

    def smooth_with_prior(
        leave_one_out_sum: Column, prior: Column | float, weight: float = prior_weight
    ) -> Column:
        return (leave_one_out_sum + prior * weight) / (F.col("count") - 1 + weight)

    def leave_one_out_mean(
        total_col: str, current_value: Column, weight: float = prior_weight
    ) -> Column:
        return smooth_with_prior(
            F.col(total_col) - current_value, population_means[total_col], weight
        )

    def sum_adjacent_hours(histogram: Column) -> Column:
        return sum(
            histogram[F.pmod(hour + offset, F.lit(_HOURS_PER_DAY))]
            for offset in (-1, 0, 1)
        )

    mean = leave_one_out_mean("sizes", log_amount)
    variance = F.greatest(
        leave_one_out_mean("squares", log_amount * log_amount) - mean * mean,
        F.lit(_MIN_VARIANCE),
    )
    outflow_share = leave_one_out_mean(
        "paid_out", is_outflow.cast("int"), _SIGN_PRIOR_FRACTION * prior_weight
    )
    relative_gap = (F.col("gap_ms") + 1) / (
        leave_one_out_mean("gaps", F.col("gap_ms")) + 1
    )
    components_df = salted_join(
        features_df,
        profiles_df,
        "customer",
        counts=profiles_df.select("customer", "count"),
    ).select(
        "seq",
        "customer",
        "amount",
        ((log_amount - mean) / F.sqrt(variance)).alias("amount_z"),
        F.when(is_outflow, outflow_share)
        .otherwise(1 - outflow_share)
        .alias("sign_share"),
        smooth_with_prior(
            sum_adjacent_hours(F.col("hours")) - 1,
            sum_adjacent_hours(F.lit(population_means["hours"])),
        ).alias("timing_share"),
        F.coalesce(-F.expm1(-relative_gap), F.lit(1.0)).alias("pace_chance"),
    )
    neg_log_likelihood = (
        -F.log("sign_share")
        - F.log("timing_share")
        - _PACE_WEIGHT * F.log("pace_chance")
    )
    return components_df.withColumn(
        "anomaly_score", F.col("amount_z") ** 2 / 2 + neg_log_likelihood
    )


def _with_transaction_features(valid_df: DataFrame) -> DataFrame:
    """Derive the log-scaled ``size``, UTC ``hour`` and ``gap_ms`` since the customer's previous transaction."""
    sent_ms = F.unix_millis("ts").alias("sent_ms")
    timestamped_df = valid_df.select(
        "seq", "customer", "amount", sent_ms, F.struct(sent_ms, "seq").alias("moment")
    )
    return with_previous(
        timestamped_df, ["customer"], {"previous_ms": "sent_ms"}, "moment"
    ).select(
        "seq",
        "customer",
        "amount",
        F.log1p(F.abs(F.col("amount").cast("double"))).alias("size"),
        (F.pmod("sent_ms", F.lit(DAY_MS)) / HOUR_MS).cast("int").alias("hour"),
        (F.col("sent_ms") - F.col("previous_ms")).cast("double").alias("gap_ms"),
    )
