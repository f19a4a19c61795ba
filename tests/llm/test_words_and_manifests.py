"""Spelling variants, token counts and dataset manifests against brute force."""

import hashlib
import random
import re
from collections import Counter

import sentencepiece
from pyspark.sql import functions as F
from rows import documents, odd_texts, text

from stockpulse.llm import merkle, pieces, spelling, token_counts


def near(a, b):
    """One character inserted, deleted or replaced."""
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def variants(texts, shortest, fewest, ratio):
    counts = Counter(w for t in texts for w in re.findall("[a-zà-ÿÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if len(w) >= shortest)
    words = {w: n for w, n in counts.items() if n >= fewest}
    found, form = {}, {}
    for w, n in words.items():
        others = [v for v in words if near(w, v)]
        best = min(others, key=lambda v: (-words[v], v), default=None)
        if best and words[best] >= ratio * n:
            form[w] = best
        found[w] = len(others)
    result = set()
    for w, n in words.items():
        root = w
        while root in form:
            root = form[root]
        result.add((w, form.get(w), root, n, found[w], words[form[w]] if w in form else None))
    return result


def test_spelling_variants(spark):
    r = random.Random(3)
    words = ["".join(r.choice("aab") for _ in range(r.randrange(3, 7))) for _ in range(60)] + ["été", "ete", "étée", "Éta"]
    texts = [" ".join(r.choices(words, [1 / (i + 1) ** 1.5 for i in range(len(words))], k=300)) for _ in range(8)]
    texts += odd_texts() + ["aaaa1aaab-AAAA_a", "× ÷"]
    docs = documents(spark, texts, extra="word n form key")
    got = {tuple(x) for x in spelling.spelling_variants(docs, shortest=3, fewest=2, ratio=2).collect()}
    expected = variants(texts, 3, 2, 2)
    assert got == expected
    assert sum(root not in (w, form) for w, form, root, *_ in expected) > 0  # some chains are longer than one step
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


def test_counts_survive_being_handed_on_early(spark, monkeypatch):
    monkeypatch.setattr(spelling, "COUNTED", 1)
    docs = documents(spark, ["red roses", "Red rose", None] * 5)
    assert {tuple(r) for r in spelling.word_counts(docs, shortest=3).collect()} == {("red", 10), ("roses", 5), ("rose", 5)}


def test_token_counts_equal_the_library(spark):
    texts = odd_texts() + [" ", "\n", "\n\n x", "a \n b", "  two  spaces ", "▁ ▁▁x", "<s> </s>", "tab\tand\r\nbreak", "x" * 5000, text(1, 50)]
    library = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    ids = [None, *range(1, len(texts))]
    docs = documents(spark, texts, ids, extra="words slice n_tokens kept")
    got = token_counts.token_counts(docs, pieces.read_model(pieces.default_model()), keep=("doc_id", "words", "n_tokens"))
    assert got.columns == ["doc_id", "words", "n_bytes", "n_tokens"]
    expected = Counter((i, len(t or ""), len((t or "").encode()), len(library.encode(t or ""))) for i, t in zip(ids, texts))
    assert Counter(map(tuple, got.collect())) == expected
    assert token_counts.token_counts(docs.limit(0), pieces.read_model(pieces.default_model())).count() == 0


def h(s):
    return hashlib.sha256(s.encode()).hexdigest()


def tree(nodes):
    """The top over ``nodes``, and for each the digests before and after it on the way up."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        tops, under = [], []
        for a in range(0, len(nodes), 16):
            run = nodes[a:a + 16]
            for j in range(len(run)):
                for i in below[a + j]:
                    paths[i].append(("".join(run[:j]), "".join(run[j + 1:])))
            tops.append(h("".join(run)))
            under.append([i for group in below[a:a + 16] for i in group])
        nodes, below = tops, under
    return nodes[0], paths


def test_proofs_lead_to_the_root(spark):
    sizes = {None: 3, "": 1, "a": 257, "b": 16, "c": 17, "é": 1, **{f"g{i:02}": 1 for i in range(15)}}
    rows = [(g, None if i == 2 else i // 2, f"{g} {i}") for g, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "name string, at long, text string").withColumn("digest", F.lit(7)).withColumn(
        "leaf", merkle.leaf_digest("name", "at", "text"))
    manifest = merkle.build_manifest(docs, group="name", order="at")
    proven = merkle.with_proofs(manifest).withColumn("folded", merkle.root_from(F.col("leaf"), F.col("_proof"))).collect()

    def part(v):
        return "-" if v is None else f"{len(str(v).encode())}:{v}"

    groups = {}
    for g, at, t in rows:
        groups.setdefault(g, []).append((at is not None, at or 0, h(part(g) + part(at) + part(t)), t))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [tree([leaf for *_, leaf, _ in sorted(groups[g])]) for g in names]
    root, above = tree([top for top, _ in trees])
    expected = {}
    for g, (top, paths), way in zip(names, trees, above):
        for (*_, leaf, t), path in zip(sorted(groups[g]), paths):
            expected[t] = leaf, top, path + way
    assert manifest.root == root and len(proven) == len(rows)
    for r in proven:
        assert (r.leaf, r["_top"], [tuple(p) for p in r["_proof"]]) == expected[r.text]
        assert r.folded == root and r.digest == 7


def test_a_changed_row_fails_and_odd_tables_have_manifests(spark):
    docs = documents(spark, [*odd_texts(), "x", "x"], [*range(len(odd_texts())), 99, 99])
    leaf = merkle.leaf_digest(*docs.columns)
    rows = docs.withColumn("leaf", leaf).withColumn("changed", merkle.leaf_digest(*docs.columns[:-1], F.lit(-1)))
    proven = merkle.with_proofs(merkle.build_manifest(rows, group="source", order="doc_id"))
    root = lambda c: {r[0] for r in proven.select(merkle.root_from(F.col(c), F.col("_proof"))).collect()}
    manifest = merkle.build_manifest(rows, group="source", order="doc_id")
    assert root("leaf") == {manifest.root} and manifest.root not in root("changed")
    single = merkle.build_manifest(rows.limit(1), group="source", order="doc_id")
    assert [(r.leaf, r["_proof"]) for r in merkle.with_proofs(single).collect()] == [(single.root, [])]
    empty = merkle.build_manifest(rows.limit(0), group="source", order="doc_id")
    assert empty.root is None and merkle.with_proofs(empty).count() == 0
