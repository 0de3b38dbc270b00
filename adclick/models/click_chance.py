"""Predict an impression's click probability from its ids and page placement.

Each id and the placement is target-encoded as `evidence`: the log-odds difference between its
smoothed historical click rate and the global rate. A logistic regression combines these nine
features. The encodings stay in DataFrames, so the model supports any id cardinality without
feature hashing, and only ten coefficients are collected to the driver.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exp,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from adclick.functions.rates import has_valid_counts, conditional_sum
from adclick.operators.joins import JoinSide, attach, measure_join_sides, union_all
from adclick.schema import AD_ID_FIELDS, COUNT_FIELDS, ID_FIELDS, PLACEMENT_FIELDS
from adclick.sources.folders import estimate_file_bytes
from adclick.sources.scratch import materialize

_KEYS = (*ID_FIELDS, "place")
_EVIDENCE = [f"{key}_evidence" for key in _KEYS]
# These keys are joined first, so their evidence columns are included in all later shuffles.
_NON_AD_IDS = tuple(key for key in ID_FIELDS if key not in AD_ID_FIELDS)
# Every scan reads all keys to compute a row's fold, so low-cardinality keys share a scan.
_AGGREGATION_KEY_GROUPS = (
    ("query_id", "display_url"),
    ("user_id", "advertiser_id", "place"),
    ("title_id", "keyword_id"),
    ("ad_id", "description_id"),
)
_MAX_BYTES_IN_ONE_SCAN = 64 * 2**20
_RIDGE = 1e-3
# Keeps a probability from reaching exactly 0 or 1 in floating point.
_MAX_LOG_ODDS = 20.0


@dataclass(frozen=True)
class ClickChanceModel:
    """Per-key evidence lookup tables and the logistic regression coefficients that combine them."""

    evidence: Sequence[JoinSide]
    intercept: float
    weights: Sequence[float]

    @classmethod
    def fit(
        cls, log: DataFrame, prior_impressions: float = 30.0, n_folds: int = 5
    ) -> "ClickChanceModel":
        """Fit the evidence tables and weights on all rows with valid counts.

        Rates are smoothed with `prior_impressions` pseudo-impressions at the global rate to
        regularize rare ids. The weights are fitted on out-of-fold evidence to avoid target leakage,
        while the final evidence tables use all folds. If all impressions have the same outcome,
        the ids carry no signal and every weight is 0.
        """
        fold = pmod(xxhash64(*_KEYS), n_folds).cast("int")
        train_df = _with_placement(log.filter(has_valid_counts())).withColumn(
            "fold", fold
        )
        counts = _fold_totals(train_df, n_folds)
        global_sums = [conditional_sum(f"all_{name}s", name) for name in COUNT_FIELDS]
        n_clicks, n_impressions = (
            counts.filter("key_name = 'place'").agg(*global_sums).first()
        )
        prior = (n_clicks + 0.5) / (n_impressions + 1)

        def compute_evidence(prefix: str) -> Column:
            clicks = col(f"{prefix}_clicks") + prior_impressions * prior
            non_clicks = col(f"{prefix}_impressions") + prior_impressions - clicks
            return F.log(clicks / non_clicks) - _log_odds(prior)

        full_evidence = compute_evidence("all")
        oof_evidence = [compute_evidence(f"without_{i}") for i in range(n_folds)]
        lookups = measure_join_sides(
            [(_select_key_evidence(counts, key, full_evidence), [key]) for key in _KEYS]
        )
        if not 0 < n_clicks < n_impressions:
            return cls(lookups, _log_odds(prior), [0.0] * len(_KEYS))
        return cls(
            lookups, *_weigh(_join_fold_evidence(train_df, counts, oof_evidence))
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add a `probability` column, strictly between 0 and 1. Unseen values are encoded as 0."""
        terms = (
            f"{weight!r}D * coalesce({name}, 0)"
            for weight, name in zip(self.weights, _EVIDENCE, strict=True)
        )
        log_odds = expr(" + ".join(terms)) + self.intercept
        clipped = least(greatest(log_odds, lit(-_MAX_LOG_ODDS)), lit(_MAX_LOG_ODDS))
        probability = (1 / (1 + exp(-clipped))).alias("probability")
        return attach(_with_placement(df), self.evidence).select(
            *df.columns, probability
        )


def _log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))


def _with_placement(df: DataFrame) -> DataFrame:
    return df.withColumn("place", array(*PLACEMENT_FIELDS).cast("string"))


def _fold_totals(df: DataFrame, n_folds: int) -> DataFrame:
    """Sum clicks and impressions per key, both overall (`all`) and out of fold (`without_<fold>`).

    Only the per-fold sums are shuffled and stored, since most of them are 0. Large logs are
    aggregated a few keys at a time so that each task's aggregation state fits in memory.
    """
    folds, derived_cols = range(n_folds), {}
    key_groups = (
        _AGGREGATION_KEY_GROUPS
        if estimate_file_bytes(df) > _MAX_BYTES_IN_ONE_SCAN
        else [_KEYS]
    )
    unpivoted_df = union_all(
        df.unpivot([*COUNT_FIELDS, "fold"], list(group), "key_name", "key_value")
        for group in key_groups
    )
    fold_sums = (
        conditional_sum(name, f"{name}s_{i}", f"fold = {i}")
        for i in folds
        for name in COUNT_FIELDS
    )
    for name in COUNT_FIELDS:
        total = " + ".join(f"{name}s_{i}" for i in folds)
        derived_cols[f"all_{name}s"] = expr(total)
        derived_cols |= {
            f"without_{i}_{name}s": expr(f"{total} - {name}s_{i}") for i in folds
        }
    totals_df = unpivoted_df.groupBy("key_name", "key_value").agg(*fold_sums)
    return materialize(totals_df, "evidence", "key_name", compact=True).withColumns(
        derived_cols
    )


def _select_key_evidence(
    counts: DataFrame, key: str, evidence: Column, *also: str
) -> DataFrame:
    key_counts_df = counts.filter(f"key_name = '{key}'")
    return key_counts_df.select("key_value", evidence, *also).toDF(
        key, f"{key}_evidence", *also
    )


def _join_fold_evidence(
    df: DataFrame, counts: DataFrame, oof_evidence: Sequence[Column]
) -> DataFrame:
    """Join each key's out-of-fold evidence to the rows without shuffling other folds' values."""
    evidence_array = array(*oof_evidence)
    fold = col("fold")
    occurs_in_fold = (
        expr(f"without_{i}_impressions < all_impressions")
        for i in range(len(oof_evidence))
    )
    exploded_df = counts.select(
        "*", posexplode(array(*occurs_in_fold)).alias("fold", "occurs")
    )
    join_sides = [
        (
            (
                _select_key_evidence(
                    exploded_df.filter("occurs"), key, evidence_array[fold], "fold"
                ),
                [key, "fold"],
            )
            if key in _NON_AD_IDS
            else (_select_key_evidence(counts, key, evidence_array), [key])
        )
        for key in sorted(_KEYS, key=lambda key: key not in _NON_AD_IDS)
    ]
    array_cols = [f"{key}_evidence" for key in _KEYS if key not in _NON_AD_IDS]
    return attach(df, measure_join_sides(join_sides)).withColumns(
        {name: col(name)[fold] for name in array_cols}
    )


def _weigh(df: DataFrame) -> tuple[float, list[float]]:
    """Fit a logistic regression of clicks on the evidence and return its intercept and weights."""
    assembled_df = VectorAssembler(inputCols=_EVIDENCE, outputCol="features").transform(
        df.fillna(0.0, _EVIDENCE)
    )
    train_df = assembled_df.selectExpr(
        "features", "click / impression AS label", "impression"
    )
    regression = GeneralizedLinearRegression(
        family="binomial", weightCol="impression", regParam=_RIDGE, tol=1e-4
    )
    model = regression.fit(materialize(train_df, "out-of-fold-evidence", compact=True))
    return model.intercept, model.coefficients.toArray().tolist()
