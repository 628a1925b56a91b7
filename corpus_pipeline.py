"""From raw documents to token ids: the stages of a training-data pipeline.

Each stage takes all documents that the one before kept, and all but the last
return the columns of the documents. Between two stages the documents are
written to the shared folder and read again, so a lost executor costs at most
the work of one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.benchmark_overlap import benchmark_overlap
from souk.llm.byte_bpe import RANK_FILE, coded_text
from souk.llm.language_id import UNDETERMINED, told_language, train_language_field
from souk.llm.near_duplicates import near_duplicate_components
from souk.llm.repeated_lines import kept_text, line_keep_bitmaps
from souk.session import bound_text_batches, work_dir
from souk.sources.tables import read_table


# From this share of a text's words on, the language found in it counts more than the stored one.
SURE = 0.9


def _other_columns(docs: DataFrame) -> Column:
    """All columns but the text as one, so that a stage's own columns cannot clash with them."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row")


def _unpacked(docs: DataFrame, rows: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``docs`` again, some of them changed."""
    changed = {"text": F.col("text")} | changed
    return rows.select(*[changed.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told; fill in a missing ``lang`` and correct a wrong one.

    A stored language stays where the text does not clearly speak for another.
    Only texts without any letter are rejected. The model learns from the
    documents that name their language; without any, none can be told.
    """
    field = spark.sparkContext.broadcast(train_language_field(docs))
    told = docs.select("text", _other_columns(docs), told_language(F.col("text"), field).alias("told")).filter(F.col("told.lang_pred") != UNDETERMINED)
    return _unpacked(docs, told, lang=F.when(F.col("told.score") >= SURE, F.col("told.lang_pred")).otherwise(F.coalesce("row.lang", "told.lang_pred")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep a line that many documents share in one of them; drop documents that lose all their text.

    ``n_chars`` follows the text. Documents without an id stay as they are.
    """
    rows = docs.select("doc_id", "text", _other_columns(docs)).join(line_keep_bitmaps(docs), "doc_id", "left")
    rows = rows.withColumn("kept", F.when(F.col("keep_bitmap").isNull(), F.col("text")).otherwise(kept_text("text", "keep_bitmap")))
    rows = rows.filter(F.col("keep_bitmap").isNull() | F.col("kept").rlike(r"\S"))
    n_chars = F.when(F.col("keep_bitmap").isNull(), F.col("row.n_chars")).otherwise(F.length("kept")).cast(docs.schema["n_chars"].dataType)
    return _unpacked(docs, rows, text=F.col("kept"), n_chars=n_chars)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of near copies.

    Rows without an id belong to no group and stay.
    """
    bound_text_batches(spark)  # pairs travel with both their sets
    copies = near_duplicate_components(docs).filter("NOT kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more comes from benchmark items."""
    overlap = benchmark_overlap(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(overlap.filter("contaminated").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, with the text that they decode to."""
    coded = docs.select("doc_id", "lang", "source", coded_text(F.col("text"), os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)).alias("coded"))
    n_tokens = F.size("coded.token_ids").cast("long").alias("n_tokens")
    return coded.select("doc_id", F.col("coded.decoded").cast("string").alias("text"), "lang", "source", n_tokens, "coded.token_ids")


STAGES = [
    ("language identification", identify_language),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs, folder = read_table(spark, sf_dir, "documents"), work_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
