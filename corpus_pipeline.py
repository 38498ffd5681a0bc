"""Convert raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the folder containing the
``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askhouse.llm.decontamination import find_leaks, remove_contaminated
from askhouse.llm.line_dedup import remove_boilerplate_lines
from askhouse.llm.near_dedup import remove_near_duplicates
from askhouse.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    pack_chunks,
    vocabulary_path,
)
from askhouse.llm.queries import (
    END_OF_DOCUMENT,
    SEQUENCE_TOKENS,
    VOCABULARY,
    read_table,
)
from askhouse.llm.toxicity import fit_toxicity_model
from askhouse.session import build_session
from askhouse.storage.scratch import materialize_in_scope, release


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model fit on the labelled ones. Keep all if none is labelled."""
    return fit_toxicity_model(docs, read_table(spark, sf_dir, "labels")).remove_toxic(
        docs
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines and recompute ``n_chars``. No documents are dropped."""
    n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
    return remove_boilerplate_lines(docs).withColumn("n_chars", n_chars)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per connected component at 80% similarity, and all texts with no words."""
    return remove_near_duplicates(docs, threshold=0.8)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item. Null texts are kept."""
    return remove_contaminated(
        docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return a row per chunk with token ids and position. Null text yields only the end token."""
    chunks = tokenize_and_chunk(
        docs, vocabulary_path(VOCABULARY), END_OF_DOCUMENT, SEQUENCE_TOKENS
    )
    return pack_chunks(chunks, SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents`` in order, materializing each stage's output to Parquet."""
    source_df = docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        result_df = materialize_in_scope(stage, spark, docs, sf_dir)
        if docs is not source_df:
            release(docs)
        docs = result_df
    return docs


def main() -> None:
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help="the folder with documents.parquet and the other tables"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.tables)).write.parquet(args.output)


if __name__ == "__main__":
    main()
