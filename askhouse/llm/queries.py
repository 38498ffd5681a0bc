"""Queries that run each corpus operator with production settings on the tables in one folder.

The folder contains ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``, each
stored as ``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from askhouse.llm.decontamination import find_leaks, summarize_leaks
from askhouse.llm.html_extraction import extract_main_text
from askhouse.llm.language_id import fit_language_model, identify_languages
from askhouse.llm.line_dedup import remove_boilerplate_lines
from askhouse.llm.near_dedup import find_near_duplicate_clusters
from askhouse.llm.packing import tokenize_and_chunk, pack_chunks, vocabulary_path
from askhouse.llm.search import quantize, top_k_search
from askhouse.llm.sharding import assign_shards
from askhouse.llm.substring_dedup import remove_repeated_strings
from askhouse.llm.toxicity import DEFAULT_THRESHOLD, fit_toxicity_model

VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
SEQUENCE_TOKENS = 4096

# Size of the length prefix stored before each document in a shard.
_RECORD_HEADER_BYTES = 8


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def boilerplate_free_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that appear in more than 1% of the documents from the same source."""
    cleaned = remove_boilerplate_lines(
        read_table(spark, folder, "documents"), count_as="n_removed"
    )
    return cleaned.select("doc_id", "source", "text", "n_removed")


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% Jaccard similarity of five-word shingles."""
    return find_near_duplicate_clusters(
        read_table(spark, folder, "documents"), threshold=0.85
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the labels for evaluation."""
    docs = read_table(spark, folder, "documents")
    held_out = _split_id(4) == 2
    model = fit_toxicity_model(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= DEFAULT_THRESHOLD).cast("int")
    return model.score(docs.select("doc_id", "text")).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page and count its characters."""
    texts = extract_main_text(read_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbors of every twentieth embedding.

    Embeddings are quantized to steps of 1/64 and ranked by inner product.
    """
    embeddings = read_table(spark, folder, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 64).alias("weights"))
    return top_k_search(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document contains at least half of a benchmark item, and which one."""
    docs = read_table(spark, folder, "documents")
    return summarize_leaks(
        docs, find_leaks(docs, read_table(spark, folder, "benchmark"))
    )


def repeated_string_removals(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-byte substrings that occur in earlier documents and summarize the result.

    Return removal statistics and a SHA-256 digest of the remaining bytes for each document.
    """
    removed = F.aggregate(
        "spans", F.lit(0).cast("long"), lambda n, span: n + span.end - span.start
    )
    return remove_repeated_strings(
        read_table(spark, folder, "documents"), min_bytes=50
    ).select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def shard_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's position, size and checksum in 24 shards balanced by row count."""
    content = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    records = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.length(content).cast("long") + _RECORD_HEADER_BYTES).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    return assign_shards(records, 24).withColumn("grown_shard", F.lit(None).cast("int"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's main language, holding out a fifth of them for evaluation."""
    docs = read_table(spark, folder, "documents")
    held_out = _split_id(5) == 0
    return identify_languages(docs, fit_language_model(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        F.size("languages").alias("n_languages"),
    )


def packing_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each chunk's position and checksum."""
    docs = read_table(spark, folder, "documents")
    chunks = tokenize_and_chunk(
        docs, vocabulary_path(VOCABULARY), END_OF_DOCUMENT, SEQUENCE_TOKENS
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    chunk_metadata = chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    return pack_chunks(chunk_metadata, SEQUENCE_TOKENS)


def _split_id(num_splits: int) -> Column:
    """Deterministically hash ``doc_id`` into one of ``num_splits`` splits."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_splits
