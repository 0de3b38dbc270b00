"""Pipeline that converts raw documents into token files in training order.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the folder of Parquet tables. Its output
is materialized as Parquet in the cluster's shared folder and read back as the next stage's input.
All stages except the last preserve their input columns. Every stage handles nulls in any column,
texts of any length and duplicate rows, and returns empty output for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from adclick.llm import queries
from adclick.llm.decontamination import ContainmentSearch
from adclick.llm.simhash import SimHash
from adclick.llm.token_files import input_order_columns
from adclick.session import start_session
from adclick.sources.folders import require_absent
from adclick.sources.scratch import materialize, scratch_scope


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by quality classifier. Null text counts as empty; duplicates get the same result."""
    return queries.fit_quality_model(spark, sf_dir).keep_good(
        docs, queries.QUALITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest doc_id in each SimHash cluster. Texts with no words form one cluster."""
    return SimHash(shingle_words=3, max_distance=3).drop_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least 80% of a benchmark item's five-word shingles.

    Items shorter than one shingle must appear in full.
    """
    benchmark_df = queries.read_corpus_table(spark, sf_dir, "benchmark")
    return ContainmentSearch(shingle_words=5, threshold=0.8).drop_contaminated(
        docs, benchmark_df
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times in curriculum order, skipping those with no words."""
    return queries.build_default_curriculum(docs).mix(docs)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write token files in input order, then read them back and return per-row metadata."""
    return queries.export_tokens(docs, *input_order_columns(docs), folder=folder)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, token_folder: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return one row per exported document.

    Token files are written to `token_folder`, which must not exist, or to scratch space by default.
    """
    if token_folder:
        require_absent(spark, token_folder)
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        options = {"folder": token_folder} if stage is write_tokens else {}
        docs = materialize(stage(spark, docs, sf_dir, **options), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line and clean up its intermediate tables."""
    parser = argparse.ArgumentParser(description="From raw documents to token files.")
    parser.add_argument(
        "data_dir", help="holds documents, labels and benchmark as Parquet"
    )
    parser.add_argument("token_folder", help="a new folder for the token files")
    args = parser.parse_args()
    spark = start_session("corpus pipeline")
    with scratch_scope(spark):
        exported_df = run(spark, args.data_dir, args.token_folder)
        exported_df.selectExpr(
            "count(*) AS documents", "sum(n_tokens) AS tokens"
        ).show()


if __name__ == "__main__":
    main()
