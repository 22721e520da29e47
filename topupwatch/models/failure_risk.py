"""Per-order failure probability model, used as a baseline for observed service quality.

The model is additive in the log-odds of failure: an intercept plus effects for channel, province,
their interaction (``pair``), and hour. Each term is fitted to the residuals of the previous ones
and shrunk towards zero for small samples. The interaction penalty is estimated from the data.
Unseen feature values have zero effect. Training scans the facts once, then uses aggregated counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, lit, median, struct, to_json

from topupwatch.operators.joins import lookup_join
from topupwatch.operators.records import POSITION_KEY
from topupwatch.session import materialize, new_work_folder
from topupwatch.sources.tables import read_facts
from topupwatch.storage.tables import Table

FEATURES = ["province_code", "channel_code", "hour"]
TERMS = {
    "channel": ["channel_code"],
    "province": ["province_code"],
    "pair": ["province_code", "channel_code"],
    "hour": ["hour"],
}
# A term's penalty is the inverse of the prior variance of its effects.
MAIN_PENALTY = 4
HOUR_PENALTY = 50
MIN_PAIR_PENALTY = 1
MAX_PAIR_PENALTY = 50
MODEL_SCHEMA = "term string, value string, effect double"
FIRST_SCORED_DAY = "20240303"

_RISK_SQL = "1 / (1 + exp(-log_odds))"


def fit_risk_model(facts: DataFrame) -> DataFrame:
    """Fit the model and return rows of ``term``, JSON-encoded feature ``value`` and ``effect``."""
    counts = facts.groupBy("day", *FEATURES).agg(
        expr("count(*) AS orders"), expr("sum(1 - success) AS failures")
    )
    stats = materialize(counts, "risk-cells")
    intercept = stats.selectExpr(
        "ln((coalesce(sum(failures), 0) + 1) / (coalesce(sum(orders - failures), 0) + 9))"
    ).first()[0]

    stats = stats.withColumn("log_odds", lit(intercept))
    stats = _with_term_effect(
        _with_term_effect(stats, "channel", MAIN_PENALTY), "province", MAIN_PENALTY
    )
    stats = materialize(stats, "risk-cells")
    stats = _with_term_effect(stats, "pair", _estimate_pair_penalty(stats))
    effect_structs = (
        struct(
            lit(term).alias("term"), _term_value_json(term), col(term).alias("effect")
        )
        for term in ("channel", "province", "pair")
    )
    effects = stats.select(inline(array(*effect_structs)))
    effects = effects.groupBy("term", "value").agg(F.max("effect"))
    intercept_row = facts.sparkSession.range(1).select(
        lit("base"), lit(""), lit(intercept)
    )
    return (
        intercept_row.union(effects)
        .union(_estimate_hour_effects(stats))
        .toDF("term", "value", "effect")
    )


def with_risk(orders: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``risk`` to ``orders`` from its ``FEATURES`` columns. Both inputs should be materialized.

    Only distinct feature combinations are joined to the model, which avoids skewed join keys.
    """
    feature_key = to_json(array(*FEATURES)).alias("combination")
    term_keys = [struct(lit("base").alias("term"), lit("").alias("value"))]
    term_keys += [
        struct(lit(term).alias("term"), _term_value_json(term)) for term in TERMS
    ]
    terms = (
        orders.select(*FEATURES)
        .distinct()
        .select(feature_key, inline(array(*term_keys)))
    )
    risks = (
        lookup_join(terms, model, ["term", "value"], "inner")
        .groupBy("combination")
        .agg(F.sum("effect").alias("log_odds"))
        .selectExpr("combination", f"{_RISK_SQL} AS risk")
    )
    scored = lookup_join(
        orders.select("*", feature_key), materialize(risks, "risks"), ["combination"]
    )
    return scored.drop("combination")


def failure_risk_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_scored_day: str = FIRST_SCORED_DAY,
) -> DataFrame:
    """Train on days before ``first_scored_day``, save the model, and score the remaining days."""
    path = f"{output_dir or new_work_folder(spark, 'risk')}/risk_model"
    facts = read_facts(spark, data_dir, channel_code="channelCode")
    facts = materialize(
        facts.select(*POSITION_KEY, "day", *FEATURES, "success"), "facts"
    )
    is_scored = col("day") >= first_scored_day
    Table(spark, path, MODEL_SCHEMA).replace(fit_risk_model(facts.filter(~is_scored)))
    scored = with_risk(facts.filter(is_scored), Table(spark, path, MODEL_SCHEMA).read())
    return scored.selectExpr(*POSITION_KEY, "int(1 - success) AS failed", "risk")


def _term_value_json(term: str) -> Column:
    return to_json(array(*TERMS[term])).alias("value")


def _regularized_effect(penalty: float, over_clause: str = "") -> Column:
    """Return the log odds ratio of a group's observed to expected rate, shrunk by a prior."""
    orders = f"sum(orders) {over_clause}"
    failures = f"sum(failures) {over_clause}"
    expected_rate = f"(sum(orders * {_RISK_SQL}) {over_clause} / {orders})"
    return expr(f"""ln(({failures} * (1 - {expected_rate}) + {penalty})
               / (({orders} - {failures}) * {expected_rate} + {penalty}))""")


def _with_term_effect(stats: DataFrame, term: str, penalty: float) -> DataFrame:
    """Store the term's effect in its own column and add it to ``log_odds``."""
    effect = _regularized_effect(
        penalty, f"OVER (PARTITION BY {', '.join(TERMS[term])})"
    )
    return stats.withColumn(term, effect).withColumn(
        "log_odds", col("log_odds") + col(term)
    )


def _estimate_pair_penalty(stats: DataFrame) -> float:
    """Estimate the interaction penalty from overdispersion in province-channel failure counts."""
    pair_residuals = stats.groupBy(*TERMS["pair"]).agg(
        expr(f"sum(failures - orders * {_RISK_SQL}) AS excess"),
        expr(f"sum(orders * {_RISK_SQL} * (1 - {_RISK_SQL})) AS by_chance"),
    )
    variance_sql = "try_divide(sum(pow(excess, 2) - by_chance), sum(pow(by_chance, 2)))"
    variance = pair_residuals.selectExpr(variance_sql).first()[0] or 0
    return max(MIN_PAIR_PENALTY, 1 / max(variance, 1 / MAX_PAIR_PENALTY))


def _estimate_hour_effects(stats: DataFrame) -> DataFrame:
    """Estimate each hour's effect relative to the daily median.

    Taking the median across days makes the estimate robust to outages.
    """
    return (
        stats.groupBy("day", "hour")
        .agg(_regularized_effect(HOUR_PENALTY).alias("effect"))
        .withColumn(
            "effect", col("effect") - median("effect").over(Window.partitionBy("day"))
        )
        .groupBy(lit("hour"), _term_value_json("hour"))
        .agg(median("effect"))
    )
