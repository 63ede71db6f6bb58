"""Build a training packing plan from raw documents: filter, deduplicate, decontaminate, redact.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and all
but the last preserve the input columns. See the operators for how nulls, duplicate rows and extra
columns are handled. Empty input produces empty output at every stage.

``spark-submit corpus_pipeline.py TABLES OUT`` also writes the packed sequences as shuffled
shards. Rerunning with the same ``OUT`` resumes after the last completed step.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from duebook.llm.decontamination import drop_contaminated
from duebook.llm.near_duplicates import drop_near_duplicates
from duebook.llm.quality import drop_low_quality
from duebook.llm.queries import SHARDS, packing_plan, planned_sequences
from duebook.llm.secrets import redact_secrets
from duebook.llm.sharding import shuffle_into_shards, write_shards
from duebook.llm.steps import load_or_compute_step
from duebook.llm.tables import read_corpus_table
from duebook.plans.scratch import materialize, new_scratch_folder
from duebook.session import build_session


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, empty, too short or repetitive."""
    return drop_low_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate at 80% similarity on five-word shingles, keeping the lowest id per cluster."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram of a benchmark item, or a whole shorter item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. No documents are dropped."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a training sequence."""
    return packing_plan(docs)


STAGES = [
    ("quality_rules", quality),
    ("near_dedup", near_duplicates),
    ("decontamination", decontamination),
    ("secret_scan", secrets),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in shared scratch storage."""
    return run_stages(spark, sf_dir, new_scratch_folder(spark, "corpus"))["packing"]


def run_stages(spark: SparkSession, sf_dir: str, out: str) -> dict[str, DataFrame]:
    """Return stage results by name, checkpointed under ``out``. Completed stages are not rerun."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    results = {}
    for name, stage in STAGES:
        docs = results[name] = load_or_compute_step(
            spark, out, name, partial(stage, spark, docs, sf_dir)
        )
    return results


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the stages, write the training shards, and print each step's output row count."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "out", help="folder for the results; take a new one when anything changes"
    )
    parser.add_argument("--shards", type=int, default=SHARDS)
    parser.add_argument("--seed", type=int, default=0, help="seed of the shuffle")
    args = parser.parse_args(argv)
    spark = spark or build_session()
    results = run_stages(spark, args.tables, args.out)

    def build_shards() -> DataFrame:
        sequences = materialize(
            planned_sequences(results["secret_scan"], results["packing"])
        )
        return shuffle_into_shards(sequences, args.shards, length("ids"), args.seed)

    results["shards"] = load_or_compute_step(
        spark, args.out, "shards", build_shards, write_shards
    )
    for name, df in results.items():
        print(f"{name}: {df.count()} rows")


if __name__ == "__main__":
    main()
