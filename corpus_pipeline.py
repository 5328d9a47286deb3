"""The corpus pipeline: from raw documents to a deduplicated, clean training mix.

``STAGES`` lists the stages in order.  Each takes the documents that the one before
it kept and the data folder, and returns a DataFrame.  ``run`` applies them to the
``documents`` table; between stages the documents are written to the shared
scratch folder, so a lost executor never sets back more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plateful.llm.decontamination import find_benchmark_passages
from plateful.llm.filters import without
from plateful.llm.jaccard_join import near_duplicates
from plateful.llm.line_rules import apply_line_rules, fit_lines
from plateful.llm.mixing import mix_sources
from plateful.llm.quality_model import fit_quality, score_quality
from plateful.runtime import scratch_path
from plateful.sources.tables import read_table


def classify_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the quality classifier, trained on ``labels``, finds more likely bad than good."""
    model = fit_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return score_quality(docs, model, "_score").where("_score >= 0.5").select(*docs.columns)


def apply_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that are too short, repeat themselves, or are mostly boilerplate lines."""
    model = fit_lines(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return apply_line_rules(docs, model).where("kept").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates; rows without an id stay."""
    return without(docs, near_duplicates(docs).where("doc_id <> component_id").select("doc_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents of which a twentieth or more is benchmark text; rows without an id stay."""
    found = find_benchmark_passages(docs, read_table(spark, data_dir, "benchmark"))
    return without(docs, found.where("contaminated").select("doc_id"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the mix takes words from, with how many (``taken``, repeats counted)."""
    return mix_sources(docs).where("taken > 0")


STAGES = [
    ("quality classifier", classify_quality),
    ("quality rules", apply_rules),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of the data folder."""
    docs = read_table(spark, data_dir, "documents")
    folder = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
