"""Spelling variants of words, found by rotations.

Two words are near if one inserted, deleted or replaced character turns one into the other.
With an end mark, a word of m characters has m + 1 rotations.  Rotated so that the edited
character comes last, near words agree in all that precedes it:

* words that differ in one character share a rotation up to its last character;
* a word with one character more, rotated up to that character, is a whole rotation of the
  word without it.

So each word enters the group of each of its rotations, and the group of each rotation
without its last character.  Spark sorts and groups these; a group holds at most one word
per character that can stand in the edited place, however large the vocabulary is, and
yields one row per member, not per pair.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.llm.frames import slices, stored
from stockpulse.session import ship_package

# Latin letters, those with accents included.
LETTERS = "A-Za-zÀ-ÿ"
END = "$"
# Distinct words that a task counts before it hands them on.
COUNTED = 500_000


def _count(batches: Iterable[pa.RecordBatch], shortest: int) -> Iterator[pa.RecordBatch]:
    words = re.compile(f"[{LETTERS}]{{{shortest},}}")
    counts: Counter[str] = Counter()

    def take() -> pa.RecordBatch:
        made = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])
        counts.clear()
        return made

    for batch in batches:
        for part in slices(batch, "text"):
            for text in pc.ascii_lower(part.column("text")).to_pylist():
                if text:
                    counts.update(words.findall(text))
            if len(counts) >= COUNTED:
                yield take()
    yield take()


def word_counts(docs: DataFrame, *, shortest: int, text: str = "text") -> DataFrame:
    """``word`` and its occurrences ``n``: runs of at least ``shortest`` letters, A-Z in lower case."""
    ship_package(docs.sparkSession)
    counted = docs.select(F.col(text).alias("text")).mapInArrow(partial(_count, shortest=shortest), "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def near_words(words: DataFrame) -> DataFrame:
    """Per word that has any: ``n_near``, how many words are near, and ``nearest``.

    ``words`` has distinct ``word`` and ``n``.  ``nearest`` (``n``, ``word``) is the most
    frequent near word, the first in code-point order among equals.
    """
    size = F.length("word")
    turned = words.select("word", "n", size.alias("size"), F.explode(F.sequence(F.lit(0), size)).alias("turn")).withColumn(
        "rotation", F.concat(F.expr("substring(word, turn + 1)"), F.lit(END), F.expr("substring(word, 1, turn)")))
    # Dropping any letter of a run of equal ones gives the same word; the first stands for all.
    first = F.expr("turn = 1 OR substring(word, turn - 1, 1) != substring(word, turn, 1)")
    keys = F.array(
        F.struct(F.col("rotation").alias("key"), F.lit(True).alias("first")),
        F.struct(F.when(F.col("turn") > 0, F.expr("substring(rotation, 1, size)")).alias("key"), first.alias("first")),
    )
    member = F.struct((-F.col("n")).alias("less"), "word", "size", "k.first")
    groups = (
        turned.withColumn("k", F.explode(keys)).filter("k.key IS NOT NULL")
        .groupBy("k.key").agg(F.sort_array(F.collect_list(member)).alias("members")).filter("size(members) > 1")
    )
    near = F.expr("""transform(members, a -> struct(a.word AS word, filter(members, b ->
        a.word != b.word AND (a.size = b.size OR (a.first AND b.first))) AS near))""")
    found = groups.select(F.explode(near).alias("m")).filter("size(m.near) > 0")
    nearest = F.min(F.struct(F.col("m.near")[0]["less"].alias("less"), F.col("m.near")[0]["word"].alias("word")))
    return found.groupBy("m.word").agg(F.sum(F.size("m.near")).cast("long").alias("n_near"), nearest.alias("best")).select(
        "word", "n_near", F.struct((-F.col("best.less")).alias("n"), "best.word").alias("nearest"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where its form's form and so on leads; each step doubles the reach."""
    links = stored(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "forms")
    while not links.filter("moved").isEmpty():
        further = links.select(F.col("word").alias("_from"), F.col("root").alias("_to"))
        links = stored(links.join(further, F.col("root") == F.col("_from"), "left").select(
            "word", F.coalesce("_to", "root").alias("root"), F.col("_to").isNotNull().alias("moved")), "forms")
    return links.drop("moved")


def spelling_variants(docs: DataFrame, *, text: str = "text", shortest: int = 7, fewest: int = 2, ratio: int = 10) -> DataFrame:
    """Words of a corpus with the form that each is probably a misspelling of.

    Words have at least ``shortest`` letters and ``fewest`` occurrences.  A word's ``form``
    is its most frequent near word if that occurs at least ``ratio`` times as often, and
    ``root`` the end of the chain of forms, or the word itself.  Further columns: ``n`` and
    ``form_n``, occurrences of the word and its form, and ``n_near``.  Null and empty texts
    hold no words; a table without words gives no rows.
    """
    words = stored(word_counts(docs, shortest=shortest, text=text).filter(F.col("n") >= fewest), "words")
    better = F.col("nearest.n") >= ratio * F.col("n")
    judged = stored(words.join(near_words(words), "word", "left").select(
        "word", F.when(better, F.col("nearest.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(better, F.col("nearest.n")).alias("form_n")), "judged-words")
    roots = _roots(judged.filter("form is not null"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
