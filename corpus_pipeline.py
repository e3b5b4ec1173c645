"""From raw documents to packed training sequences, in five stages.

Each stage works on all that the one before it kept. All but the last return the columns
of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routewise.config import read_table
from routewise.llm import benchmark_overlap, language, packing, secrets, shingle_join
from routewise.llm.common import BENCHMARK, DOCUMENTS, staged, tokenizer_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
#: A text that costs this many bits a byte in its best language is no text of any of them.
MAX_BITS_PER_BYTE = 8.0


def _rows(docs: DataFrame, *columns: str) -> DataFrame:
    """``docs`` for an operator that returns each row's id: the id holds the columns to keep."""
    return docs.select(F.struct(*columns).alias("doc_id"), "text")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones are in, with ``lang`` as identified.

    A null text and one without letters are in no language and go.
    """
    found = language.identify(_rows(docs, "doc_id", "source", "n_chars"), language.train_on_documents(docs), with_text=True)
    known = found.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("bits_per_byte") <= MAX_BITS_PER_BYTE))
    return known.select("doc_id.*", "text", F.col("lang_pred").alias("lang")).select(COLUMNS)


def keep_one_of_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each near-duplicate group: that with the least id, or any if none has an id.

    Rows are compared each on its own, also those that repeat an id or have none. A text
    without words is like no other; of such rows one is kept for each id, and all without an id.
    """
    rows = staged(docs.select(*COLUMNS, F.monotonically_increasing_id().alias("row")), "numbered-documents")
    groups = shingle_join.near_duplicate_groups(rows.select(F.col("row").alias("doc_id"), "text"))
    groups = groups.withColumnRenamed("doc_id", "row").join(rows.select("row", "doc_id"), "row")
    wordless = F.when(F.col("n_shingles") == 0, F.col("doc_id"))
    group = F.when(wordless.isNull(), F.col("component_id"))
    first = groups.groupBy(group.alias("group"), wordless.alias("wordless")).agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("least"))
    return rows.join(first.select("least.row"), "row", "left_semi").select(COLUMNS)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark; a null text has none."""
    rows = _rows(docs, "doc_id", "lang", "source", "n_chars")
    found = benchmark_overlap.find_benchmark(rows, read_table(spark, sf_dir, BENCHMARK))
    return found.where(F.size("hits") == 0).select("doc_id.*", "text").select(COLUMNS)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mask in place of each secret; a null text stays null."""
    clean = secrets.mask_secrets(_rows(docs, "doc_id", "lang", "source"), secrets.train_on_documents(docs)).select("doc_id.*", "text")
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as pieces of training sequences, each next to what it resembles; a null text counts as empty."""
    return packing.pack(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_duplicates),
    ("benchmark", drop_benchmark_text),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, one after the other, over the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, DOCUMENTS)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
