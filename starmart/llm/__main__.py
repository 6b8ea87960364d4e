"""Apply one corpus operator to a Parquet table, and write the full result to a new Parquet folder."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starmart.llm import (
    bpe,
    chat,
    fingerprints,
    jaccard_join,
    line_dedup,
    packing,
    quality,
    sharding,
    toxicity,
)
from starmart.llm.queries import (
    END_OF_DOCUMENT,
    NEIGHBOURS,
    SEQUENCE_TOKENS,
    SHARDS,
    VECTOR_SCALE,
    limit_arrow_batch_size,
)
from starmart.llm.vector_search import VectorIndex, quantize_vector
from starmart.session import build_session


def shard(rows: DataFrame, args: argparse.Namespace) -> None:
    """Partition documents into shards of roughly equal byte size, with one folder per shard."""
    sharding.write_shards(sharding.shard_by_bytes(rows, args.shards), args.output)


def score_toxicity(rows: DataFrame, args: argparse.Namespace) -> None:
    """Train on the documents with a `toxic` label, and add a `toxicity` score to every document."""
    model = toxicity.train_toxicity_model(
        rows, rows.sparkSession.read.parquet(args.labels)
    )
    toxicity.score_toxicity(rows, model).write.parquet(args.output)


def score_quality(rows: DataFrame, args: argparse.Namespace) -> None:
    """Train on the documents with a `quality` label, and add a `quality` score to every document."""
    model = quality.train_quality_model(
        rows, rows.sparkSession.read.parquet(args.labels)
    )
    quality.score_quality(rows, model).write.parquet(args.output)


def fingerprint(rows: DataFrame, args: argparse.Namespace) -> None:
    """Add a `fingerprint` to each document, using a lexicon built from the full corpus."""
    fingerprints.add_fingerprint(rows, fingerprints.Lexicon(rows)).write.parquet(
        args.output
    )


def index(rows: DataFrame, args: argparse.Namespace) -> None:
    """Build a vector index for `search` from the `vec_id` and `embedding` columns."""
    VectorIndex.build(
        rows.withColumn("vector", quantize_vector("embedding", args.scale))
    ).save(args.output)


def search(rows: DataFrame, args: argparse.Namespace) -> None:
    """Find the top-k indexed vectors by inner product for each (`vec_id`, `embedding`) row."""
    queries_df = rows.withColumn("vector", quantize_vector("embedding", args.scale))
    VectorIndex.load(rows.sparkSession, args.index).search(
        queries_df, args.k
    ).write.parquet(args.output)


def dedup_lines(rows: DataFrame, args: argparse.Namespace) -> None:
    """Remove repeated line sequences from the documents, keeping the first occurrence."""
    line_dedup.remove_repeated_lines(rows, args.min_bytes).write.parquet(args.output)


def dedup_documents(rows: DataFrame, args: argparse.Namespace) -> None:
    """Keep one document from each group of near-duplicates."""
    jaccard_join.drop_near_duplicates(rows, args.width, args.threshold).write.parquet(
        args.output
    )


def format_chats(rows: DataFrame, args: argparse.Namespace) -> None:
    """Format rows of `conv_id`, `turn`, `role` and `text` as training examples with a loss mask."""
    chat.format_conversations(rows).write.parquet(args.output)


def encode(rows: DataFrame, args: argparse.Namespace) -> None:
    """Encode each document, replacing `text` with token `ids`."""
    bpe.encode(rows, bpe.read_vocabulary(args.vocabulary)).drop("text").write.parquet(
        args.output
    )


def decode(rows: DataFrame, args: argparse.Namespace) -> None:
    """Decode each row, replacing token `ids` with `text`."""
    bpe.decode(rows, bpe.read_vocabulary(args.vocabulary), name="text").drop(
        "ids"
    ).write.parquet(args.output)


def pack(rows: DataFrame, args: argparse.Namespace) -> None:
    """Encode the documents and pack them into training sequences."""
    chunks_df = packing.pack_documents(
        rows, bpe.read_vocabulary(args.vocabulary), args.capacity, args.end_id
    )
    packing.assemble_sequences(chunks_df).write.parquet(args.output)


# Options and defaults for each command. A default of None marks a required path.
COMMANDS = {
    shard: {"shards": SHARDS},
    score_toxicity: {"labels": None},
    score_quality: {"labels": None},
    fingerprint: {},
    index: {"scale": VECTOR_SCALE},
    search: {"index": None, "k": NEIGHBOURS, "scale": VECTOR_SCALE},
    dedup_lines: {"min-bytes": 0},
    dedup_documents: {
        "width": jaccard_join.SHINGLE_WORDS,
        "threshold": jaccard_join.THRESHOLD,
    },
    format_chats: {},
    encode: {"vocabulary": None},
    decode: {"vocabulary": None},
    pack: {"vocabulary": None, "capacity": SEQUENCE_TOKENS, "end-id": END_OF_DOCUMENT},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = argparse.ArgumentParser(prog="starmart.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, options in COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument("input", help="Parquet file or folder")
        subparser.add_argument("output", help="new Parquet folder")
        for name, default in options.items():
            if default is None:
                subparser.add_argument(f"--{name}", required=True, metavar="PATH")
            else:
                subparser.add_argument(
                    f"--{name}",
                    type=type(default),
                    default=default,
                    help=f"default: {default}",
                )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session("starmart-corpus")
    limit_arrow_batch_size(spark)
    args.run(spark.read.parquet(args.input), args)


if __name__ == "__main__":
    main()
