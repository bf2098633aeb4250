"""From raw documents to training sequences: judge, deduplicate and pack."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martflow.llm import line_dedup, near_dedup, packing, quality_classifier, quality_rules
from martflow.llm.corpus import documents
from martflow.sources.stage import stage

#: Name and function of each stage. A function takes (spark, docs, data_dir); its result,
#: stored, is the next one's docs. All but the last return the columns of documents.
STAGES = [
    ("quality classifier", quality_classifier.keep_good),
    ("quality rules", quality_rules.keep_good),
    ("line dedup", line_dedup.drop_lines),
    ("near dedup", near_dedup.keep_first),
    ("packing", packing.pack_kept),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents under ``sf_dir``; returns the packed pieces."""
    docs = documents(spark, sf_dir)
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
