"""SentencePiece encoding and decoding with an Aho-Corasick automaton.

The automaton holds every piece of a SentencePiece model.  One pass over the text
visits, at each position, the pieces that end there (the automaton's output links,
longest first) and relaxes the best way to reach that position:

* unigram models keep the highest sum of piece scores;
* merge (BPE) models have ranks instead of probabilities.  There the best way is
  the only one whose last two pieces the merges would leave apart, so the ids are
  those the merges give.

Characters without a piece fall back to their UTF-8 bytes.  No piece spans a word
start, so texts are handled word by word and each task remembers the words it met.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2 as model_format

from stockpulse.llm.frames import read_table, with_text_columns

MARK = "▁"  # stands for a space inside pieces
NORMAL, UNKNOWN_KIND, CONTROL, USER, BYTE = 1, 2, 3, 4, 6
# Words and piece pairs a task remembers.
REMEMBERED = 400_000


class PieceModel(dict):
    """A model read from its serialised form; as a dict, word -> ids as int32 bytes."""

    def __init__(self, raw: bytes):
        super().__init__()
        spec = model_format.ModelProto()
        spec.ParseFromString(raw)
        self.merges = spec.trainer_spec.model_type == 2
        self.prefix = MARK if spec.normalizer_spec.add_dummy_prefix else ""
        if spec.normalizer_spec.precompiled_charsmap or spec.normalizer_spec.remove_extra_whitespaces:
            raise ValueError("models that rewrite characters or white space aren't supported")
        self.scores = [p.score for p in spec.pieces]
        self.ids = {p.piece: i for i, p in enumerate(spec.pieces) if p.type in (NORMAL, USER)}
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(spec.pieces) if p.type == BYTE}
        self.unknown = next(i for i, p in enumerate(spec.pieces) if p.type == UNKNOWN_KIND)
        # The usual penalty of an unknown character: ten below the worst piece.
        self.unknown_score = min((self.scores[i] for i in self.ids.values()), default=0.0) - 10
        self.names = [p.piece for p in spec.pieces]
        self.surface = pa.array([self._surface(p) for p in spec.pieces], pa.binary())
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.automaton.add_word(piece, (len(piece), i))
        self.automaton.make_automaton()
        apart = all(MARK not in p.lstrip(MARK) and (p == "\n" or "\n" not in p) for p in self.ids)
        self.words = re.compile(f"{MARK}*[^{MARK}\n]+|{MARK}+|\n" if apart else r"(?s).+")
        self.pairs: dict[tuple[int, int], bool] = {}

    @staticmethod
    def _surface(piece) -> bytes:
        if piece.type == BYTE:
            return bytes([int(piece.piece[3:5], 16)])
        return b"" if piece.type == CONTROL else piece.piece.replace(MARK, " ").encode()

    def merged(self, symbols: list[str]) -> list[str]:
        """Merge neighbours, best score first and leftmost among equals, while a piece spells them."""
        while True:
            best = None
            for i in range(len(symbols) - 1):
                piece = self.ids.get(symbols[i] + symbols[i + 1])
                if piece is not None and (best is None or self.scores[piece] > best[0]):
                    best = (self.scores[piece], i)
            if best is None:
                return symbols
            i = best[1]
            symbols[i:i + 2] = [symbols[i] + symbols[i + 1]]

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether the merges leave two neighbouring pieces as they are."""
        known = self.pairs.get((left, right))
        if known is None:
            a, b = self.names[left], self.names[right]
            known = self.merged(list(a + b)) == [a, b]
            if len(self.pairs) >= REMEMBERED:
                self.pairs.clear()
            self.pairs[left, right] = known
        return known

    def segment(self, word: str) -> list[int]:
        """Piece ids of one word, by a single pass over the automaton's matches."""
        return self._by_merges(word) if self.merges else self._by_scores(word)

    def _by_merges(self, word: str) -> list[int]:
        last = [-1] * (len(word) + 1)  # stays -1 at the start and after a character without a piece
        pairs = self.pairs
        for end, (length, piece) in self.automaton.iter(word):
            end += 1
            if last[end] < 0:
                before = last[end - length]
                if before >= 0:
                    apart = pairs.get((before, piece))
                    if apart is None:
                        apart = self.stay_apart(before, piece)
                    if not apart:
                        continue
                last[end] = piece
        out: list[int] = []
        n = len(word)
        while n:
            piece = last[n]
            if piece < 0:
                out += self._spelled(word[n - 1])
                n -= 1
            else:
                out.append(piece)
                n -= len(self.names[piece])
        return out[::-1]

    def _spelled(self, character: str) -> list[int]:
        """The ids of a character's bytes, last one first."""
        spelled = [self.bytes.get(b) for b in character.encode()]
        return [self.unknown] if None in spelled else spelled[::-1]

    def _by_scores(self, word: str) -> list[int]:
        n = len(word)
        last, start = [-1] * (n + 1), [0] * (n + 1)
        best = [0.0] + [-np.inf] * n
        done = 0  # positions up to here are final

        def close(upto: int) -> None:
            nonlocal done
            while done < upto:
                done += 1
                # A character that no piece covers stands for itself.
                if last[done] < 0 or (word[done - 1] not in self.ids
                                      and best[done - 1] + self.unknown_score > best[done]):
                    last[done], start[done] = self.unknown, done - 1
                    best[done] = best[done - 1] + self.unknown_score

        for end, (length, piece) in self.automaton.iter(word):
            end += 1
            close(end - 1)
            begin = end - length
            if best[begin] + self.scores[piece] > best[end]:
                best[end] = best[begin] + self.scores[piece]
                last[end], start[end] = piece, begin
        close(n)
        out: list[int] = []
        while n:
            if last[n] == self.unknown:
                out += self._spelled(word[start[n]:n])
            else:
                out.append(last[n])
            n = start[n]
        return out[::-1]

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = found = array("i", self.segment(word)).tobytes()
        return found

    def encode(self, text: str | None) -> bytes:
        """All ids of a text as int32 bytes; none for an empty or null text."""
        if not text:
            return b""
        return b"".join([self[w] for w in self.words.findall(self.prefix + text.replace(" ", MARK))])

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The texts of lists of ids; without the space that encoding puts first."""
        spelled = pa.ListArray.from_arrays(ids.offsets, self.surface.take(ids.values))
        texts = pc.binary_join(spelled, b"").to_pylist()
        cut = len(self.prefix)
        return pa.array([t[cut:].decode("utf-8", "replace") for t in texts], pa.string())


def read_model(path: str) -> bytes:
    """The model file's bytes, read by the driver; a few MB at most."""
    with open(path, "rb") as f:
        return f.read()


def _ids(model: PieceModel, texts: pa.Array) -> pa.ListArray:
    found = [model.encode(t) for t in texts.to_pylist()]
    offsets = np.cumsum([0, *[len(x) // 4 for x in found]], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(found), np.int32)))


def _encoder(shared, check: bool):
    model = PieceModel(shared.value)

    def run(texts: pa.Array) -> list[pa.Array]:
        ids = _ids(model, texts)
        made = [ids, pc.list_value_length(ids).cast(pa.int64())]
        if check:
            made.append(pc.equal(model.decode(ids), texts.fill_null("")))
        return made
    return run


def encode(docs: DataFrame, model: bytes, *, text: str = "text", check: bool = False, drop: tuple[str, ...] = ()) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``; null and empty texts have no tokens.

    With ``check``, every text is also decoded again and ``round_trip`` says whether
    it came back unchanged.  It doesn't where a text holds the character U+2581,
    which models use for the space.
    """
    fields = [T.StructField("token_ids", T.ArrayType(T.IntegerType())), T.StructField("n_tokens", T.LongType())]
    if check:
        fields.append(T.StructField("round_trip", T.BooleanType()))
    return with_text_columns(docs, text, partial(_encoder, docs.sparkSession.sparkContext.broadcast(model), check), fields, drop)


def _decode(batches, shared, ids: str, keep: list[str]):
    model = PieceModel(shared.value)
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            lists = part.column(ids)
            lists = pa.array(lists.fill_null([]).to_pylist(), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), model.decode(lists)], names=[*keep, "text"])


def decode(encoded: DataFrame, model: bytes, *, ids: str = "token_ids") -> DataFrame:
    """Replace the column of ids by ``text``; null lists give an empty text."""
    keep = [c for c in encoded.columns if c not in (ids, "text")]
    schema = T.StructType([encoded.schema[c] for c in keep] + [T.StructField("text", T.StringType())])
    shared = encoded.sparkSession.sparkContext.broadcast(model)
    return encoded.select(*keep, ids).mapInArrow(partial(_decode, shared=shared, ids=ids, keep=keep), schema)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token ids, with a check that they decode to its text."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", F.col("text"))
    return encode(docs, read_model(default_model()), check=True, drop=("text",))
