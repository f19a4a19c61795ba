"""Turn a table of documents into token ids for training, in five stages.

Each stage is a function of ``(spark, docs, tables_dir)``.  Its result is written as
Parquet and read again as the next one's ``docs``, so a lost executor never costs more
than one stage.  All but the last return the columns of ``documents``, unchanged, and any
others that ``docs`` has.  A stage takes an empty table and gives one; null texts are in no
language, so they go in the first stage, and later ones count them as empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.llm import exact_dedup, language_id, mixing, pieces, simhash
from stockpulse.llm.frames import read_table, stored


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; the rest go."""
    rows = docs.select(F.struct(*docs.columns).alias("document"), "text")
    found = language_id.identify(rows, language_id.train(docs), drop=("text",))
    return found.filter("not rejected").select("document.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def distant_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.drop_near_duplicates(docs, words=3, distance=2)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in the target mixture; small sources repeat up to four times."""
    return mixing.mix_documents(docs, weights=mixing.WEIGHTS, epochs=4, seed=42)


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document in the mixture."""
    return pieces.encode(docs, pieces.read_model(pieces.default_model()), drop=("text",))


STAGES = [
    ("known languages", known_languages),
    ("distinct documents", distinct_documents),
    ("distant documents", distant_documents),
    ("mixed sources", mixed_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
