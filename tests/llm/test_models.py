"""Language models and piece encoding: held-out accuracy, the reference library, round trips."""

import os
import random

import numpy as np
import pytest
import sentencepiece
from rows import documents, odd_texts
from sentencepiece import sentencepiece_model_pb2 as model_format

from stockpulse.llm import language_id, pieces

SYLLABLES = {"aa": "ka ro mi tu".split(), "bb": "sch ein ung der".split(), "cc": "éa oux ll que".split()}


def invented(lang, seed, words=30):
    r = random.Random(seed)
    return " ".join("".join(r.choices(SYLLABLES[lang], k=r.randint(1, 4))) for _ in range(words))


def test_language_of_unseen_texts(spark):
    rows = [(lang, invented(lang, i)) for lang in SYLLABLES for i in range(80)]
    known = spark.createDataFrame([*rows, (None, "x"), ("aa", None), ("dd", "123")], "lang string, text string")
    model = language_id.train(known)
    assert model.langs == sorted(SYLLABLES)
    tests = [(lang, invented(lang, 1000 + i, 1 + i % 12)) for lang in SYLLABLES for i in range(60)]
    odd = [(None, None), (None, ""), (None, "12 !? 34"), (None, "xyzw qwxz jjkw " * 40)]
    found = language_id.identify(spark.createDataFrame(tests + odd, "score string, text string"), model).collect()
    right = sum(r.lang_pred == lang for r, (lang, _) in zip(found, tests))
    assert right >= 0.97 * len(tests)
    assert all(0 <= r.score <= 1 for r in found)
    assert sum(r.rejected for r in found[:len(tests)]) <= 2
    assert [r.lang_pred for r in found[len(tests):-1]] == ["und"] * 3
    assert all(r.rejected for r in found[len(tests):])
    assert language_id.train(known.limit(0)) is None
    assert [r.lang_pred for r in language_id.identify(known.limit(2), None).collect()] == ["und"] * 2


def test_every_language_is_learnt_from_few_copied_texts(spark):
    rows = spark.range(6000).selectExpr("explode(sequence(0, 11)) AS n").selectExpr("concat('l', n) AS lang", "concat('text ', char(97 + n)) AS text")
    assert len(language_id.train(rows).langs) == 12


def test_probabilities_sum_to_one():
    grams = np.concatenate(list(language_id.packed_grams(invented("aa", 1, 300))))
    model = language_id.kneser_ney({"aa": np.unique(grams, return_counts=True)})
    letters = np.unique(grams & np.uint64(0xFFFF))
    for context in [int(grams[50]) & ~0xFFFF, 0x0041_0042_0043_0000]:
        p = np.exp(model.log_probs(np.array([context | int(x) for x in letters], np.uint64)))[:, 0]
        assert p.sum() == pytest.approx(1, abs=0.05)  # the rest is for letters never seen


def test_long_texts_are_scored_whole(monkeypatch):
    t = invented("cc", 3, 200)
    whole = np.concatenate(list(language_id.packed_grams(t)))
    monkeypatch.setattr(language_id, "PIECE_CHARS", 17)
    assert (np.concatenate(list(language_id.packed_grams(t))) == whole).all()


@pytest.fixture(scope="module")
def merges():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def unigram_model():
    """A hand-made unigram model: a few pieces with scores, no training."""
    spec = model_format.ModelProto()
    spec.trainer_spec.model_type = 1
    spec.normalizer_spec.name = "identity"
    spec.normalizer_spec.add_dummy_prefix = True
    spec.normalizer_spec.remove_extra_whitespaces = False
    spec.normalizer_spec.escape_whitespaces = True
    spec.trainer_spec.byte_fallback = True
    for name, kind in (("<unk>", 2), ("<s>", 3), ("</s>", 3)):
        spec.pieces.add(piece=name, score=0, type=kind)
    for b in range(256):
        spec.pieces.add(piece=f"<0x{b:02X}>", score=0, type=6)
    r = random.Random(5)
    names = {"▁", *"abcde", *("".join(r.choices("▁abcde", k=1)) + "".join(r.choices("abcde", k=r.randint(1, 4))) for _ in range(150))}
    for name in sorted(names):
        spec.pieces.add(piece=name, score=-r.uniform(1, 9) * (1 + 0.3 * len(name)), type=1)
    return spec.SerializeToString()


def test_ids_equal_the_reference_library(merges):
    r = random.Random(1)
    texts = [t for t in odd_texts() if t] + [invented("cc", i) for i in range(20)] + [
        "  two  spaces ", "tab\tand\r\nline\n\n", "internationalisation, unbelievably!", "x" * 500, " " * 40 + "deep", "日本語 текст"]
    texts += ["".join(r.choices("abcde  f", k=r.randint(1, 40))) for _ in range(300)]
    for raw in (merges, unigram_model()):
        library, own = sentencepiece.SentencePieceProcessor(model_proto=raw), pieces.PieceModel(raw)
        for t in texts:
            assert np.frombuffer(own.encode(t), np.int32).tolist() == library.encode(t), t[:80]


def test_encode_and_decode(spark, merges):
    docs = documents(spark, odd_texts(), extra="token_ids")
    encoded = pieces.encode(docs, merges, check=True)
    rows = encoded.collect()
    assert all(r.round_trip and r.n_tokens == len(r.token_ids) for r in rows)
    assert [r.text for r in pieces.decode(encoded, merges).orderBy("doc_id").collect()] == [t or "" for t in odd_texts()]
    assert pieces.encode(docs.limit(0), merges).count() == 0
