"""Pipeline that builds a training data mix from a table of raw documents.

Each stage consumes the output of the previous one. All stages except the last preserve the schema
of `documents`, so a stage can be skipped or run independently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from tailrace.llm.decontamination import drop_contaminated
from tailrace.llm.frames import word_count
from tailrace.llm.jaccard import drop_near_duplicates
from tailrace.llm.language import fit_languages
from tailrace.llm.mixing import expand_copies, plan_mix
from tailrace.llm.passages import remove_passages, find_repeated_passages
from tailrace.llm.queries import TRAINING_MIX, read_table
from tailrace.sources.folders import new_scratch_folder

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no labelled language.

    `lang` is used only as a training label and may be null. If no row is labelled, no language
    can be identified, and all documents containing a letter are kept.
    """
    return fit_languages(docs).keep_recognised(docs.select(*COLUMNS))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest id per group and one row per id.

    Rows with a null id or no words are never treated as duplicates and are kept.
    """
    return drop_near_duplicates(docs.select(*COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in a document with a lower id, and drop emptied documents.

    `n_chars` is recomputed for modified documents. All other rows, including those with a null id
    or text, are unchanged.
    """
    deduped_df = remove_passages(docs.select(*COLUMNS), find_repeated_passages(docs))
    is_unchanged = col("n_removed") == 0
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    filtered_df = deduped_df.filter(is_unchanged | (col("text") != ""))
    return filtered_df.withColumn("n_chars", n_chars).select(*COLUMNS)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Decontaminate the corpus by dropping rows whose text contains a `benchmark` item."""
    return drop_contaminated(
        docs.select(*COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight; `copy` indexes repeated documents.

    A null source is treated as a separate source, and rows with no words are dropped.
    """
    plan_df = plan_mix(docs.select(*COLUMNS), TRAINING_MIX, word_count(col("text")))
    return expand_copies(plan_df).select(*COLUMNS, "copy")


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`, writing each result to the shared checkpoint folder."""
    folder = new_scratch_folder(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (last_name, last_stage) = STAGES
    with folder.draft() as scratch:
        for name, stage in intermediate_stages:
            docs = (scratch / name).save(stage(spark, docs, sf_dir))
        return (folder / last_name).save(last_stage(spark, docs, sf_dir))
