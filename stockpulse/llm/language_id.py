"""Language identification with interpolated Kneser-Ney character models.

One model per language gives the probability of each character after the three
before it.  A text gets the language with the lowest cross-entropy per character;
it is rejected when even that is far above what the language's own texts have.

The models come from a bounded sample of labelled texts: about ``per_lang`` rows
of each language, drawn by a hash of their text.  Counting is distributed; the finished
tables (sorted arrays of packed 4-grams, 3-grams, ...) are bounded by the sample
and are broadcast.  Every text is scored whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockpulse.llm.frames import read_table, stored, with_text_columns
from stockpulse.session import ship_package

ORDER = 4
PER_LANG = 2000
UNKNOWN = "und"
SPACE = 0x20
# Characters handled at once; longer texts are scored piece by piece, in full.
PIECE_CHARS = 1 << 20

_LETTER: np.ndarray | None = None


def _letters() -> np.ndarray:
    """For each 16-bit code point: itself if a letter, else a space."""
    global _LETTER
    if _LETTER is None:
        _LETTER = np.array([i if chr(i).isalpha() else SPACE for i in range(1 << 16)], np.uint64)
    return _LETTER


def packed_grams(text: str) -> Iterator[np.ndarray]:
    """Packed 4-grams of lower-cased letters, one per letter or word end.

    Each character takes 16 bits, the newest lowest; all that aren't letters count
    as spaces, and letters beyond 16 bits as one letter.
    """
    tail = np.full(ORDER - 1, SPACE, np.uint64)
    for at in range(0, len(text), PIECE_CHARS):
        points = np.frombuffer(text[at:at + PIECE_CHARS].lower().encode("utf-32-le", "replace"), np.uint32)
        chars = _letters()[np.minimum(points, 0xFFFF)]
        high = np.flatnonzero(points > 0xFFFF)
        for i in high:
            chars[i] = 0xFFFF if chr(points[i]).isalpha() else SPACE
        chars = np.concatenate([tail, chars])
        grams = chars[ORDER - 1:].copy()
        for back in range(1, ORDER):
            grams |= chars[ORDER - 1 - back:len(chars) - back] << np.uint64(16 * back)
        tail = chars[-(ORDER - 1):]
        yield grams[(chars[ORDER - 1:] != SPACE) | (chars[ORDER - 2:-1] != SPACE)]


def _low(grams: np.ndarray, chars: int) -> np.ndarray:
    return grams & np.uint64((1 << 16 * chars) - 1)


@dataclass
class LanguageModels:
    """Sorted n-gram arrays with a log-probability per language, for each order.

    ``grams[k]`` are the packed (k+1)-grams any language has seen and ``logp[k]``
    their log-probabilities; ``contexts[k]`` and ``backoff[k]`` hold what an unseen
    (k+1)-gram pays after each context.  ``usual`` and ``spread`` calibrate rejection.
    """

    langs: list[str]
    grams: list[np.ndarray]
    logp: list[np.ndarray]
    contexts: list[np.ndarray]
    backoff: list[np.ndarray]
    floor: float
    usual: np.ndarray | None = None
    spread: np.ndarray | None = None

    def log_probs(self, grams: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Natural log-probability of each gram's last character, one column per language."""
        if order == 0:
            return np.full((len(grams), len(self.langs)), self.floor, np.float32)
        keys = self.grams[order - 1]
        at = np.minimum(np.searchsorted(keys, grams), len(keys) - 1)
        out = self.logp[order - 1][at]
        miss = np.flatnonzero(keys[at] != grams)
        if len(miss):
            rare = grams[miss]
            lower = self.log_probs(_low(rare, order - 1), order - 1)
            context = rare >> np.uint64(16)
            keys = self.contexts[order - 1]
            at = np.minimum(np.searchsorted(keys, context), len(keys) - 1)
            known = keys[at] == context
            lower[known] += self.backoff[order - 1][at[known]]
            out[miss] = lower
        return out

    def cross_entropy(self, text: str | None) -> tuple[np.ndarray, int]:
        """Nats per character under each language, and the number of characters scored."""
        total, n = np.zeros(len(self.langs)), 0
        for grams in packed_grams(text or ""):
            total -= self.log_probs(grams).sum(axis=0, dtype=np.float64)
            n += len(grams)
        return total / max(n, 1), n


def kneser_ney(counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> LanguageModels:
    """Models from each language's packed 4-grams and their counts."""
    langs = sorted(counts)
    seen = [{ORDER: counts[lang]} for lang in langs]
    for tables in seen:
        for order in range(ORDER - 1, 0, -1):
            # Below the top order, a gram counts once per different character before it.
            tables[order] = np.unique(_low(tables[order + 1][0], order), return_counts=True)
    alphabet = len(np.unique(np.concatenate([t[1][0] for t in seen]))) + 1
    model = LanguageModels(langs, [], [], [], [], -float(np.log(alphabet)))
    for order in range(1, ORDER + 1):
        grams = np.unique(np.concatenate([t[order][0] for t in seen]))
        contexts = np.unique(grams >> np.uint64(16))
        lower = np.exp(model.log_probs(_low(grams, order - 1), order - 1).astype(np.float64))
        logp = np.empty((len(grams), len(langs)), np.float32)
        backoff = np.zeros((len(contexts), len(langs)), np.float32)
        at = np.searchsorted(contexts, grams >> np.uint64(16))
        for i, tables in enumerate(seen):
            keys, number = tables[order]
            once, twice = (number == 1).sum(), (number == 2).sum()
            discount = once / (once + 2 * twice) if once and twice else 0.5
            here = np.zeros(len(grams))
            here[np.searchsorted(grams, keys)] = number
            total = np.bincount(at, here, len(contexts))
            kinds = np.bincount(at, here > 0, len(contexts))
            weight = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
            logp[:, i] = np.log(np.maximum(here - discount, 0) / np.maximum(total, 1)[at] + weight[at] * lower[:, i])
            backoff[:, i] = np.log(weight)
        model.grams.append(grams)
        model.logp.append(logp)
        model.contexts.append(contexts)
        model.backoff.append(backoff)
    return model


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang, text in zip(*(batch.column(i).to_pylist() for i in range(2))):
            for grams in packed_grams(text):
                keys, number = np.unique(grams, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(keys), pa.string()), pa.array(keys.view(np.int64)), pa.array(number)],
                    names=["lang", "gram", "n"])


def train(labelled: DataFrame, *, text: str = "text", lang: str = "lang", per_lang: int = PER_LANG) -> LanguageModels | None:
    """Fit the models on rows with a text and a language; None if there are none.

    About ``per_lang`` distinct texts of each language are drawn by hash: five of six count
    characters and the sixth calibrates rejection (all do both where a language has
    fewer than 60).
    """
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sizes = {r["lang"]: r["texts"] for r in rows.groupBy("lang").agg(F.countDistinct(F.xxhash64("text")).alias("texts")).collect()}
    if not sizes:
        return None
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30))
    chosen = F.lit(False)
    for name, n in sizes.items():
        chosen = chosen | ((F.col("lang") == name) & (draw < int(min(1.0, per_lang / n) * (1 << 30))))
    few = [name for name, n in sizes.items() if n < 60]
    sample = stored(rows.filter(chosen).distinct().withColumn("part", F.when(F.col("lang").isin(few), -1).otherwise(
        F.pmod(F.xxhash64("text", F.lit(1)), F.lit(6)))), "language-sample")
    ship_package(labelled.sparkSession)
    grams = sample.filter("part != 0").select("lang", "text").mapInArrow(_count, "lang string, gram long, n long")
    table = grams.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    if not table.num_rows:
        return None
    names, keys, number = (table.column(c).to_numpy() for c in ("lang", "gram", "n"))
    counts = {}
    for name in np.unique(names.astype(str)):
        mine = names == name
        own, n = keys[mine].view(np.uint64), number[mine]
        order = np.argsort(own)
        counts[str(name)] = (own[order], n[order])
    model = kneser_ney(counts)
    scored = with_text_columns(sample.filter("part <= 0"), "text", partial(_scores, _shared(labelled.sparkSession, model)),
                               SCORE_FIELDS, drop=("text",)).filter("lang = lang_pred")
    usual = {r["lang"]: r for r in scored.groupBy("lang").agg(
        F.avg("nats").alias("mean"), F.stddev_pop("nats").alias("sd")).collect()}
    overall = -model.floor
    model.usual = np.array([usual[x]["mean"] if x in usual else overall for x in model.langs])
    model.spread = np.array([usual[x]["sd"] if x in usual else overall for x in model.langs])
    return model


SCORE_FIELDS = [
    T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
    T.StructField("nats", T.DoubleType()), T.StructField("n_scored", T.LongType()),
    T.StructField("rejected", T.BooleanType()),
]


def _shared(spark: SparkSession, model: LanguageModels | None):
    return spark.sparkContext.broadcast(model)


def predict(model: LanguageModels | None, text: str | None) -> tuple[str, float, float, int, bool]:
    """Language, confidence, nats per character, characters scored and whether it is rejected."""
    if model is None:
        return UNKNOWN, 0.0, 0.0, 0, True
    nats, n = model.cross_entropy(text)
    if not n:
        return UNKNOWN, 0.0, 0.0, 0, True
    best = int(np.argmin(nats))
    # Characters depend on each other, so a text counts as 20 independent ones at most.
    score = 1 / np.exp((nats[best] - nats) * min(n, 20)).sum()
    rejected = False
    if model.usual is not None:
        # Short texts vary more, and one name or key in them weighs much.
        limit = model.usual[best] + max(0.5, 6 * model.spread[best]) + 10 / np.sqrt(n)
        rejected = bool(nats[best] > limit)
    return model.langs[best], float(score), float(nats[best]), n, rejected


def _scores(shared):
    model = shared.value

    def run(texts: pa.Array) -> list[pa.Array]:
        found = [predict(model, t) for t in texts.to_pylist()]
        columns = zip(*found) if found else [[] for _ in SCORE_FIELDS]
        kinds = (pa.string(), pa.float64(), pa.float64(), pa.int64(), pa.bool_())
        return [pa.array(list(c), k) for c, k in zip(columns, kinds)]
    return run


def identify(docs: DataFrame, model: LanguageModels | None, *, text: str = "text", drop: tuple[str, ...] = ()) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1), ``nats``, ``n_scored`` and ``rejected`` to each row.

    Texts that are null or have no letter get ``und`` and are rejected.  Columns
    of ``docs`` with these names are replaced.
    """
    return with_text_columns(docs, text, partial(_scores, _shared(docs.sparkSession, model)), SCORE_FIELDS, drop)


def held_out(key: str) -> Column:
    """Every fourth document by the CRC-32 of its id is never learnt from."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, from models that never saw the held-out quarter."""
    docs = read_table(spark, tables_dir, "documents")
    model = train(docs.filter(~held_out("doc_id")))
    found = identify(docs.select("doc_id", "text", held_out("doc_id").alias("held_out")), model, drop=("text",))
    return found.select("doc_id", "held_out", "lang_pred", "score", "rejected", "nats")
