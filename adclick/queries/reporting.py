"""Jobs that report observed click rates and summarise the full log."""

from pyspark.sql import DataFrame, SparkSession

from adclick.models.position_effects import position_effects
from adclick.plans.warehouse import Warehouse
from adclick.reports import performance, summaries, tokens
from adclick.schema import TOKEN_LOOKUPS


def position_click_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each placement's click rate and the position factor used to scale features."""
    return performance.rates_by_placement(Warehouse(spark, data_dir).log)


def fit_position_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each placement's position bias, controlling for (ad, query) pair attractiveness."""
    return position_effects(Warehouse(spark, data_dir).log)


def audience_click_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each advertiser's click rate by user gender and age band."""
    warehouse = Warehouse(spark, data_dir)
    return performance.rates_by_audience(warehouse.log, warehouse.lookup("user_dim"))


def advertiser_rate_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up clicks, impressions and rate overall and by advertiser, ad and purchased keyword."""
    return performance.account_totals(Warehouse(spark, data_dir).log)


def best_ads_per_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query's top three ads by click rate, among those with ten or more impressions."""
    return performance.best_observed_ads(Warehouse(spark, data_dir).log)


def creative_click_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lift of each title and description variant over its ad's overall click rate."""
    return performance.creative_lift(Warehouse(spark, data_dir).log)


def ad_rate_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each ad's rate drift between the training and later logs, to inform retraining."""
    warehouse = Warehouse(spark, data_dir)
    return performance.rate_drift(warehouse.log, warehouse.later_log)


def token_click_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the click rate per token in queries, keywords, titles and descriptions."""
    warehouse = Warehouse(spark, data_dir)
    return tokens.rates_by_token(warehouse.log, warehouse.lookups(TOKEN_LOOKUPS))


def token_match_click_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the click rate by the number of tokens shared by the query and the ad title."""
    warehouse = Warehouse(spark, data_dir)
    queries = warehouse.lookup("query_dim")
    titles = warehouse.lookup("title_dim")
    return tokens.rates_by_word_overlap(warehouse.log, queries, titles)


def approx_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct ID and pair counts in the log, to size vocabularies cheaply."""
    return summaries.estimate_distinct_counts(Warehouse(spark, data_dir).log)


def approx_frequent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter pairs (more than 1 in 5,000 log rows) without counting rare pairs."""
    return summaries.find_heavy_hitter_pairs(Warehouse(spark, data_dir).log)


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate seven percentiles of the target and the eight scaled ID rates over the full log."""
    return summaries.scaled_rate_quantiles(Warehouse(spark, data_dir).log)


def approx_advertiser_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users and queries reached by each advertiser."""
    return summaries.estimate_advertiser_reach(Warehouse(spark, data_dir).log)
