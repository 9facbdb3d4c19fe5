"""Convert raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory.
All stages except the last preserve the input columns. Every stage processes the full text without
truncation and returns an empty DataFrame for empty input.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct

from shelfspark.llm.decontamination import find_contamination
from shelfspark.llm.frames import store
from shelfspark.llm.line_dedup import remove_repeated_lines
from shelfspark.llm.near_dedup import deduplicate_groups
from shelfspark.llm.packing import split_into_pieces, pack_pieces
from shelfspark.llm.quality_rules import classify_quality
from shelfspark.llm.queries import read, read_documents
from shelfspark.session import build_session
from shelfspark.storage import release


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null, empty and very short texts.

    Classification depends only on the full text, so duplicate rows get the same result and ids may
    be null. Empty input produces empty output.
    """
    classified_df, _ = classify_quality(_pack_extra_columns(docs))
    return _restore_columns(classified_df.filter("kept"), docs)


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate runs of lines and update ``n_chars`` to the remaining text length.

    Documents reduced to whitespace are dropped. Unmodified documents are kept, even if their text
    is null or empty. Rows with the same id and text get the same result; different texts sharing an
    id are ordered by hash. Texts are not truncated, and empty input produces empty output.
    """
    deduped_df = remove_repeated_lines(_pack_extra_columns(docs))
    filtered_df = _restore_columns(
        deduped_df.filter(r"n_removed_lines = 0 OR text RLIKE r'\S'"), docs
    )
    if "n_chars" not in docs.columns:
        return filtered_df
    return filtered_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of texts that share 80% of their five-word shingles.

    Texts without words are never grouped and are always kept. Rows with the same id and text are
    deduplicated. Null ids sort first. Texts are not truncated; empty input produces empty output.
    """
    return _restore_columns(deduplicate_groups(_pack_extra_columns(docs)), docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Texts without words are kept.

    The full text is searched, so duplicate rows get the same result. Empty input produces empty
    output.
    """
    flagged_df = find_contamination(
        _pack_extra_columns(docs), read(spark, sf_dir, "benchmark")
    )
    return _restore_columns(flagged_df.filter("NOT contaminated"), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into tokenized pieces and assign them positions in 2,048-token sequences.

    A null or empty text yields only the end token, and very long texts are split. Rows with null or
    duplicate ids are all packed, with ties broken by length. Empty input produces no pieces.
    """
    packed_df = pack_pieces(split_into_pieces(docs), docs.count())
    return packed_df.withColumn("ids_crc32", crc32("token_ids")).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "token_ids",
    )


PIPELINE_STAGES = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", delete_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the ``documents`` table.

    Each stage's output is written to Parquet, read back, and released once the next is written.
    """
    docs = read_documents(spark, sf_dir)
    for name, stage in PIPELINE_STAGES:
        previous_docs = docs
        docs = store(stage(spark, docs, sf_dir), name)
        release(previous_docs)
    return docs


def _pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Select the id, the text and a struct that protects non-text columns from being overwritten."""
    extra_columns = (
        col(f"`{name.replace('`', '``')}`") for name in docs.drop("text").columns
    )
    return docs.select("doc_id", "text", struct(*extra_columns).alias("others"))


def _restore_columns(result: DataFrame, docs: DataFrame) -> DataFrame:
    """Restore the original columns of ``docs``, using the updated text from ``result``."""

    def restore_column(name: str) -> Column:
        return (col("text") if name.lower() == "text" else col("others")[name]).alias(
            name
        )

    return result.select(*map(restore_column, docs.columns))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.tables).write.parquet(
        arguments.output
    )
