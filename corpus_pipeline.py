"""Build packed training sequences from raw documents: filter, deduplicate, tokenise and pack.

Each stage takes the Spark session, the previous stage's output, and the corpus folder, whose labelled
documents are used to train the filters. All stages except the last preserve their input columns.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import (
    bpe,
    jaccard_join,
    line_dedup,
    packing,
    quality,
    queries,
    toxicity,
)
from starmart.llm.columns import temp_column_name
from starmart.session import build_session
from starmart.storage.scratch import checkpoint


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the toxicity model. Null text is treated as an empty string."""
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, sf_dir))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality model. Null text is treated as an empty string."""
    return quality.drop_low_quality(docs, queries.quality_model(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate line spans, keeping the first; recompute `n_chars` and drop documents left blank.

    Documents with no lines removed pass through unchanged, even if their text is null or empty.
    """
    removed_count_col = temp_column_name("removed")
    deduped_docs = line_dedup.remove_repeated_lines(docs, name=removed_count_col)
    is_unchanged = F.col(removed_count_col) == 0
    if "n_chars" in docs.columns:
        deduped_docs = deduped_docs.withColumn(
            "n_chars",
            F.when(is_unchanged, F.col("n_chars")).otherwise(F.char_length("text")),
        )
    return deduped_docs.filter(is_unchanged | F.col("text").rlike(r"\S")).drop(
        removed_count_col
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (Jaccard threshold 0.8 on five-word shingles).

    Documents with no words or no id are retained. Exact duplicate rows are reduced to one.
    """
    return jaccard_join.drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document chunks with their token ids, checksum and position in a 2048-token sequence.

    Null or empty text becomes one end-of-document token. `packing.assemble_sequences` concatenates the chunks.
    """
    packed = packing.pack_documents(
        docs, bpe.WordBpe(), queries.SEQUENCE_TOKENS, queries.END_OF_DOCUMENT
    )
    return packed.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_classifier", drop_low_quality),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, checkpointing each stage's output to Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline, and write one row per training sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the sequences")
    args = parser.parse_args()
    packing.assemble_sequences(
        run(build_session("corpus-pipeline"), args.corpus)
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
