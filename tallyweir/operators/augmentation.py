"""Generate synthetic months for accounts whose real history is too short to train on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweir.functions.columns import clip, seeded_hash
from tallyweir.functions.dates import add_to_year_month
from tallyweir.functions.statistics import standard_normal
from tallyweir.operators.credit import SPEND_RATIOS
from tallyweir.operators.skew import repartition_by_keys

MEASURES = (
    "income",
    "spend",
    "overdraft",
    "dscr",
    "savings_rate",
    "overdraft_freq",
    "expense_volatility",
    "income_stability",
    *SPEND_RATIOS,
    "avg_tx_amount",
    "max_tx_amount",
    "tx_count",
    "avg_3m_income",
    "avg_3m_spend",
    "spend_trend",
    "debt_payments",
)
UNBOUNDED_MEASURES = ("dscr", "spend_trend")
RATIO_MEASURES = (*SPEND_RATIOS, "overdraft_freq", "savings_rate")


def _clip_to_bounds(name: str, value: Column) -> Column:
    if name in UNBOUNDED_MEASURES:
        return value
    if name in RATIO_MEASURES:
        return clip(value, 0.0, 1.0)
    if name == "tx_count":
        return F.greatest(F.rint(value), F.lit(1.0)).cast("long")
    return F.greatest(value, F.lit(0.0))


def generate_synthetic_months(
    profile: DataFrame, num_months: int = 200, noise_scale: float = 0.05, seed: int = 42
) -> DataFrame:
    """Generate ``num_months`` future months per account by sampling its history with replacement and adding noise.

    Each measure's Gaussian noise is scaled by ``noise_scale`` times its standard deviation in that account.
    Random values are derived from hashes of account and step, so reruns and task retries produce the same rows.
    """
    month_struct = F.struct("year_month", F.array(*MEASURES).alias("values"))
    stddevs = [
        F.when(F.min(name) < F.max(name), F.stddev_samp(name)).otherwise(0.0)
        for name in MEASURES
    ]
    accounts = profile.groupBy("account_id").agg(
        F.max("year_month").alias("last_month"),
        F.sort_array(F.collect_list(month_struct)).alias("months"),
        # Cast to single precision to drop the low-order bits, which depend on row order.
        F.array(*stddevs).cast("array<float>").alias("deviations"),
    )
    sampled_month = F.col("months")[
        F.pmod(seeded_hash(seed, "account_id", "step"), F.size("months"))
    ]

    def add_noise(value: Column, index: Column) -> Column:
        return value + noise_scale * F.col("deviations")[index] * standard_normal(
            seed, "account_id", "step", index
        )

    return (
        repartition_by_keys(accounts, F.xxhash64("account_id"))
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(num_months))))
        .withColumn("source", sampled_month)
        .withColumn("values", F.transform("source.values", add_noise))
        .select(
            "account_id",
            add_to_year_month("last_month", F.col("step")).alias("year_month"),
            F.col("source.year_month").alias("source_month"),
            *[
                _clip_to_bounds(name, F.col("values")[index]).alias(name)
                for index, name in enumerate(MEASURES)
            ],
            F.lit(True).alias("is_synthetic"),
        )
    )
