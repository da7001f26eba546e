"""Named jobs over a folder with the tables documents, labels, benchmark and embeddings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.credentials import find_secrets
from claimlens.llm.decontamination import benchmark_overlaps
from claimlens.llm.language import identify_languages, train_languages
from claimlens.llm.licenses import scan_licenses
from claimlens.llm.near_duplicates import near_duplicates
from claimlens.llm.nearest import nearest_neighbours
from claimlens.llm.packing import pack_pieces, tokenised_pieces
from claimlens.llm.pseudonyms import pseudonymise
from claimlens.llm.repeated_phrases import remove_repeated_phrases
from claimlens.llm.shingle_join import shingle_components
from claimlens.llm.source_terms import source_divergence
from claimlens.llm.token_alignment import alignment_summary
from claimlens.llm.toxicity import score_toxicity, train_toxicity

#: Score from which a document counts as toxic.
TOXIC_SCORE = 0.3
#: Session setting with the key of the pseudonyms.
KEY_SETTING = "spark.claimlens.pseudonymKey"
#: Spark's setting for the most bytes of an Arrow batch, and what it is where the session doesn't say.
BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", "4m"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A table of the folder.

    Where the session leaves the size of Arrow batches open, it is set to BATCH_BYTES. Spark would
    otherwise hand 10,000 texts to a Python worker at once, however long they are.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """A quarter of the documents, by their id, from which no model learns."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score and predicted."""
    documents = read(spark, data_dir, "documents")
    model = train_toxicity(documents, read(spark, data_dir, "labels").where(~held_out()))
    return score_toxicity(documents, model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without phrases of earlier ones, as counts and a digest."""
    return remove_repeated_phrases(read(spark, data_dir, "documents"), with_text=False).drop("kept_text")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold part of a benchmark item, with the item and the overlap."""
    return benchmark_overlaps(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document: doc_id, held_out, lang_pred, score and rejected."""
    documents = read(spark, data_dir, "documents")
    found = identify_languages(documents, train_languages(documents.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = read(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document grants."""
    return scan_licenses(read(spark, data_dir, "documents"))


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with keyed pseudonyms in place of personal data."""
    return pseudonymise(read(spark, data_dir, "documents"), spark.conf.get(KEY_SETTING, "key for trial runs"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of secrets in every document, and how many of them look live."""
    found = find_secrets(read(spark, data_dir, "documents"))
    number = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    places = F.array_join(F.transform("spans", lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    return found.select(
        "doc_id", number("assign"), number("access"), number("hex"), F.sha2(places, 256).alias("base_sha256"), places.alias("spans"), F.size(F.filter("spans", lambda x: x["live"])).alias("n_live")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens in sequences of 4096: each piece with its ids, sequence and offset."""
    return pack_pieces(tokenised_pieces(read(spark, data_dir, "documents"), tokenizer_file()))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near duplicates."""
    return near_duplicates(read(spark, data_dir, "documents"))


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the words of a language's sources differ, and the words each source prefers."""
    return source_divergence(read(spark, data_dir, "documents"))


def token_correspondence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a byte-level and a piece tokenizer cut every document."""
    return alignment_summary(read(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))


def similar_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the smallest id that links between similar texts lead to."""
    return shingle_components(read(spark, data_dir, "documents"))
