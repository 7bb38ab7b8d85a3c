"""Quality filtering with a bounded false rejection rate, using only DataFrame functions.

Follows Angelopoulos et al., "Learn then Test" (2021). For each stratum, rule and cutoff, an exact
binomial test on a labelled holdout tests the null hypothesis that too many clean documents are
rejected. A rule's cutoffs are nested, so fixed-sequence testing from loose to strict needs no
correction; a Bonferroni correction is applied across rules and strata. The guarantee then holds for
all certified cutoffs simultaneously, so the most effective one can be selected.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.common.storage import Scratch, materialize
from shelfcast.llm.columns import nest_row, unnest_row
from shelfcast.llm.quality_signals import measure_quality

# Broadcasting the ids of this many labels takes a few tens of megabytes.
MAX_BROADCAST_LABELS = 1_000_000


@dataclass(frozen=True)
class Rule:
    """Rejects a document if the ratio of two `measure_quality` counts exceeds a cutoff."""

    name: str
    count: str
    per: str
    cutoffs: Sequence[float] = tuple(step / 40 for step in range(1, 40))

    def signal(self) -> Column:
        return F.try_divide(self.count, self.per)


@dataclass(frozen=True)
class RiskControl:
    """The quality rules and the statistical guarantee their cutoffs must satisfy.

    With probability ``confidence`` over the holdout sample, in all strata simultaneously, the
    combined rules reject at most ``max_false_rejection`` of the clean documents that pass the base
    checks. The base checks run before the rules and are not calibrated.
    """

    stratum: str = "lang"
    max_false_rejection: float = 0.05
    confidence: float = 0.95
    rules: Sequence[Rule] = (
        Rule("symbols", "n_symbols", "word_chars"),
        Rule("capitals", "n_capitals", "word_chars"),
        Rule("non_letters", "n_non_letters", "word_chars"),
        Rule("duplicate_lines", "n_dup_lines", "n_lines"),
    )

    def __post_init__(self) -> None:
        if not (
            0 < self.max_false_rejection < 1
            and 0.5 <= self.confidence < 1
            and self.rules
        ):
            raise ValueError(
                "needed are a rate in (0, 1), a confidence in [0.5, 1) and a rule"
            )


def evaluate_quality(
    docs_df: DataFrame, labels_df: DataFrame, config: RiskControl = RiskControl()
) -> DataFrame:
    """Return ``doc_id``, ``stratum``, quality metrics, ``failed_rules`` and ``kept`` for each row.

    ``labels_df`` has ``doc_id`` and ``quality`` (1 for clean, 0 for bad). Null labels, conflicting
    labels and labels for unknown or null ids are ignored. Null is treated as a separate stratum.
    A stratum with too few clean labels for the guarantee gets only the base checks.

    Null and empty texts fail the base checks. Duplicate rows are each evaluated, but count once in
    the holdout. A signal equal to its cutoff passes. Other columns are ignored, and empty input
    yields no rows.
    """
    metrics_df = materialize(_compute_metrics(docs_df, config), "quality-counts")
    return _apply_rules(
        metrics_df, _select_certified_cutoffs(metrics_df, labels_df, config), config
    )


def calibrate_cutoffs(
    docs_df: DataFrame, labels_df: DataFrame, config: RiskControl = RiskControl()
) -> DataFrame:
    """Return the selected ``cutoff`` per ``stratum`` and ``rule``, with its holdout counts.

    A rule is omitted where no certified cutoff rejects more bad documents than clean ones. Ties go
    to the loosest cutoff. Text is never shuffled: a small label set is broadcast to filter the
    documents first, and with a large one, metrics are computed for all documents before the join.
    """
    if labels_df.count() <= MAX_BROADCAST_LABELS:
        docs_df = docs_df.join(
            F.broadcast(labels_df.select("doc_id")), "doc_id", "left_semi"
        )
    return _select_certified_cutoffs(
        _compute_metrics(docs_df, config), labels_df, config
    )


def drop_low_quality(
    docs_df: DataFrame, cutoffs_df: DataFrame, config: RiskControl = RiskControl()
) -> DataFrame:
    """Return the full rows that pass the base checks and the cutoffs from `calibrate_cutoffs`."""
    metrics_df = measure_quality(
        nest_row(docs_df, text=F.col("text"), stratum=F.col(config.stratum))
    )
    return unnest_row(
        _apply_rules(metrics_df.drop("text"), cutoffs_df, config).filter("kept")
    )


def max_false_rejections(num_clean: Column, rate: float, significance: float) -> Column:
    """Return the largest k with P(Binomial(num_clean, rate) <= k) <= significance, or -1 if none.

    With at most k false rejections, the one-sided Clopper-Pearson bound stays within ``rate``. The
    tail is summed in log space because its terms underflow for a large holdout.
    """

    def make_state(log_pmf: Column, log_cdf: Column, max_allowed: Column) -> Column:
        return F.struct(
            log_pmf.alias("term"), log_cdf.alias("tail"), max_allowed.alias("allowed")
        )

    def add_term(acc: Column, k: Column) -> Column:
        log_cdf = acc["tail"]
        log_pmf = (
            acc["term"] + F.log((num_clean - k) / (k + 1)) + math.log(rate / (1 - rate))
        )
        return make_state(
            log_pmf,
            F.greatest(log_cdf, log_pmf) + F.log1p(F.exp(-F.abs(log_cdf - log_pmf))),
            F.when(log_cdf <= math.log(significance), k).otherwise(acc["allowed"]),
        )

    log_pmf_zero = num_clean * math.log1p(-rate)
    initial_state = make_state(log_pmf_zero, log_pmf_zero, F.lit(-1).cast("long"))
    k_values = F.sequence(F.lit(0).cast("long"), F.floor(num_clean * rate))
    return F.aggregate(k_values, initial_state, add_term)["allowed"]


def _compute_metrics(docs_df: DataFrame, config: RiskControl) -> DataFrame:
    texts_df = docs_df.select("doc_id", F.col(config.stratum).alias("stratum"), "text")
    return measure_quality(texts_df).drop("text")


def _select_certified_cutoffs(
    metrics_df: DataFrame, labels_df: DataFrame, config: RiskControl
) -> DataFrame:
    rule_window = Window.partitionBy("stratum", "rule")
    cumulative_window = rule_window.orderBy(F.desc_nulls_last("cutoff"))
    gain = F.col("bad_rejected") - F.col("clean_rejected")
    with Scratch(metrics_df.sparkSession) as scratch:
        counts_df = scratch.table(
            _count_holdout_by_cutoff(metrics_df, labels_df, config), "holdout"
        )
        num_test_sequences = max(
            1, counts_df.select("stratum", "rule").distinct().count()
        )
        max_allowed = max_false_rejections(
            F.col("clean_labels"),
            rate=config.max_false_rejection / len(config.rules),
            significance=(1 - config.confidence) / num_test_sequences,
        )
        candidates_df = counts_df.select(
            "stratum",
            "rule",
            "cutoff",
            F.sum("clean").over(rule_window).alias("clean_labels"),
            F.sum("clean").over(cumulative_window).alias("clean_rejected"),
            F.sum("bad").over(cumulative_window).alias("bad_rejected"),
        ).withColumn("clean_allowed", max_allowed)
        # Rejections never decrease as cutoffs tighten, so passing cutoffs precede the first failure.
        certified_df = candidates_df.filter(
            F.col("cutoff").isNotNull()
            & (F.col("clean_rejected") <= F.col("clean_allowed"))
        )
        rank = F.row_number().over(rule_window.orderBy(gain.desc(), F.desc("cutoff")))
        selected_df = (
            certified_df.filter(gain > 0)
            .withColumn("choice", rank)
            .filter("choice = 1")
        )
        return scratch.keep(scratch.table(selected_df.drop("choice"), "cutoffs"))


def _count_holdout_by_cutoff(
    metrics_df: DataFrame, labels_df: DataFrame, config: RiskControl
) -> DataFrame:
    """Count labelled documents by the loosest cutoff that rejects them (null if none does)."""
    consistent_labels_df = (
        labels_df.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("best"))
        .filter("quality = best")
    )

    def find_max_exceeded_cutoff(rule: Rule) -> Column:
        cutoffs = F.array(*[F.lit(float(cutoff)) for cutoff in rule.cutoffs])
        exceeded = F.filter(
            cutoffs, lambda cutoff: cutoff < F.col("signals")[rule.name]
        )
        return F.struct(
            F.lit(rule.name).alias("rule"), F.array_max(exceeded).alias("cutoff")
        )

    max_signals = [F.max(rule.signal()).alias(rule.name) for rule in config.rules]
    return (
        metrics_df.filter(~F.col("base_failed"))
        .groupBy("doc_id", "stratum")
        .agg(F.struct(*max_signals).alias("signals"))
        .join(consistent_labels_df, "doc_id")
        .select(
            "stratum",
            "quality",
            F.inline(F.array(*map(find_max_exceeded_cutoff, config.rules))),
        )
        .groupBy("stratum", "rule", "cutoff")
        .agg(F.sum("quality").alias("clean"), F.sum(1 - F.col("quality")).alias("bad"))
    )


def _apply_rules(
    metrics_df: DataFrame, cutoffs_df: DataFrame, config: RiskControl
) -> DataFrame:
    cutoff_by_rule = F.map_from_entries(F.collect_list(F.struct("rule", "cutoff")))
    strata_df = cutoffs_df.groupBy(F.col("stratum").alias("calibrated")).agg(
        cutoff_by_rule.alias("cutoffs")
    )
    # Materialize so Spark knows the size: it broadcasts a small table, or else splits skewed strata.
    strata_df = materialize(strata_df, "strata")
    failures = [
        F.when(rule.signal() > F.try_element_at("cutoffs", F.lit(rule.name)), rule.name)
        for rule in config.rules
    ]
    return (
        metrics_df.join(
            strata_df, F.col("stratum").eqNullSafe(F.col("calibrated")), "left"
        )
        .withColumn("failed_rules", F.array_compact(F.array(*failures)))
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
        .drop("calibrated", "cutoffs")
    )
