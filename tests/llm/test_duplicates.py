"""Exact, near, passage and line duplicates against brute force."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from rows import documents, odd_texts, text

from stockpulse.llm import exact_dedup, line_dedup, mixing, simhash, substring_dedup
from stockpulse.llm.components import connected_components

ASCII_LOWER = {i: i + 32 for i in range(65, 91)}


def sha(t):
    return hashlib.sha256(t.encode()).hexdigest()


def test_exact_duplicates(spark):
    texts = odd_texts() + odd_texts()[:9]
    ids = [*range(len(texts) - 3), 5, 5, None]
    got = exact_dedup.exact_duplicates(documents(spark, texts, ids, extra="identity h row")).collect()
    plain = [(t or "").translate(ASCII_LOWER) for t in texts]
    groups = defaultdict(list)
    for n, (i, p) in enumerate(zip(ids, plain)):
        groups[p].append((i is not None, i or 0, n))
    expected = Counter()
    for n, (i, p) in enumerate(zip(ids, plain)):
        known, keep, row = max(groups[p])
        expected[i, keep if known else None, len(groups[p]), row == n, sha(p)] += 1
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.kept, r.text_sha256) for r in got) == expected


def test_texts_with_one_hash_stay_apart(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup.F, "xxhash64", lambda *c: exact_dedup.F.lit(1).cast("long"))
    texts = ["a", "b", "a", "A", "c" * 9000, "c" * 9000, "c" * 8999 + "d", "c" * 4096]
    got = exact_dedup.exact_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: r.keep_id for r in got} == {0: 3, 2: 3, 3: 3, 1: 1, 4: 5, 5: 5, 6: 6, 7: 7}


def test_drop_exact_duplicates_keeps_columns(spark):
    docs = documents(spark, ["x", "X", None, "", "y"], [1, 2, 3, None, None], extra="_row")
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or -1, r.text) for r in kept.collect()) == [(-1, "y"), (2, "X"), (3, None)]
    assert exact_dedup.drop_exact_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("operator", [
    exact_dedup.drop_exact_duplicates, lambda docs: simhash.drop_near_duplicates(docs, words=3, distance=2),
    mixing.mix_documents, line_dedup.remove_repeated_lines, lambda docs: substring_dedup.remove_repeats(docs, length=20)])
def test_results_do_not_depend_on_file_splits(spark, tmp_path, operator):
    texts = [text(i % 40, 30) + "\n" + text(i % 40 + 100, 30) for i in range(90)]
    documents(spark, texts).repartitionByRange(9, "doc_id").write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    rows = lambda df: sorted(map(str, df.collect()))
    expected, found = rows(operator(docs)), operator(docs)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1k")  # as when executors join or leave between two reads
    try:
        assert rows(found) == expected
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def slow_fingerprint(t, k):
    words = (t or "").encode().lower().split()
    grams = [b" ".join(words[i:i + k]) for i in range(max(len(words) - k + 1, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_components(spark):
    texts = [t if t is None or len(t) < 5000 else t[:5000] for t in odd_texts()]
    base = text(9, 300).split()
    texts += [" ".join(base[:i] + ["changed"] + base[i + 1:]) for i in range(0, 300, 7)]
    prints = [slow_fingerprint(t, 3) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        root = [min(root[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 2) for i in range(len(texts))]
    got = simhash.near_duplicates(documents(spark, texts, extra="fp component"), words=3, distance=2).collect()
    assert {r.doc_id: (r.fingerprint % (1 << 64), r.component) for r in got} == dict(enumerate(zip(prints, root)))
    kept = simhash.drop_near_duplicates(documents(spark, texts), words=3, distance=2).collect()
    assert len(kept) == len(set(root))
    assert simhash.near_duplicates(documents(spark, []), words=3, distance=2).count() == 0


@pytest.mark.parametrize("spread", [8, 20, 64])
def test_close_links_connect_large_groups(spread):
    r = np.random.default_rng(spread)
    centres = r.integers(0, 1 << 64, 30, dtype=np.uint64)
    flips = np.uint64(1) << r.integers(0, spread, (2000, 3)).astype(np.uint64)
    prints = np.unique(r.choice(centres, 2000) ^ np.bitwise_xor.reduce(flips, axis=1))

    def classes(pairs):
        root = {int(p): int(p) for p in prints}

        def find(x):
            while root[x] != x:
                x = root[x]
            return x
        for a, b in pairs:
            a, b = find(int(a)), find(int(b))
            root[max(a, b)] = min(a, b)
        return {p: find(p) for p in root}

    near = np.bitwise_count(prints[:, None] ^ prints) <= 2
    expected = classes((prints[i], prints[j]) for i, j in zip(*np.nonzero(np.triu(near, 1))))
    got = [(a, b) for x, y in simhash.close_links(prints, (1 << 64) - 1, 2) for a, b in zip(x, y)]
    assert classes(got) == expected


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 300)] + [(500, 500), (-5, -9)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.root for r in got} == {
        **dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 300), 100), -5: -9, -9: -9}
    assert len(got) == 41 + 200 + 2


def slow_repeats(ids, texts, length):
    order = sorted(range(len(texts)), key=lambda i: (ids[i] is None, ids[i] or 0, i))
    words = [(t or "").encode().split() for t in texts]
    seen, drop = set(), [set() for _ in texts]
    for i in order:
        for j in range(len(words[i]) - length + 1):
            window = tuple(words[i][j:j + length])
            if window in seen:
                drop[i].update(range(j, j + length))
            seen.add(window)
    kept = [b" ".join(w for j, w in enumerate(words[i]) if j not in drop[i]) for i in range(len(texts))]
    return Counter((ids[i], len(words[i]), len(drop[i]), hashlib.sha256(kept[i]).hexdigest()) for i in range(len(texts)))


@pytest.mark.parametrize("chunk", [1, 2000, 4 << 20])
def test_repeated_passages(spark, monkeypatch, chunk):
    texts = [*odd_texts(), "a b " * 60, "b a " * 40, text(7, 25) + " " + text(7, 25), "z " + text(4, 100) + " " + text(2, 45)]
    ids = [*range(30, 30 - len(texts) + 2, -1), None, 20]
    docs = documents(spark, texts, ids, extra="bucket")
    if chunk > 1:
        docs = docs.coalesce(1)
    got = substring_dedup.remove_repeats(docs, length=20).collect()
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.kept_sha256) for r in got) == slow_repeats(ids, texts, 20)
    assert all(sha(r.kept_text) == r.kept_sha256 for r in got)


def test_repeats_in_a_bucket_despite_equal_hashes():
    words = b"a b c a b d a b c"
    left = np.arange(0, 13, 2)
    same = substring_dedup.repeats(words, np.zeros(7, np.uint64), left, left + 5)
    assert same.tolist() == [words[i:i + 5] in [words[j:j + 5] for j in left[:n]] for n, i in enumerate(left)]


def removed_lines(before, after):
    """Runs of lines that ``after`` lacks, as found by aligning from the front."""
    runs, left = [[]], after.split("\n") if after else []
    for line in before.split("\n"):
        if left and line == left[0]:
            left.pop(0)
            runs.append([])
        else:
            runs[-1].append(line)
    assert not left
    return [r for r in runs if r]


def test_copied_blocks_go_wherever_they_stand(spark):
    """Blocks of any size, shifted, cut short or continued, between lines of their own."""
    block = [text(i, 6) for i in range(40)]
    short = [[text(100 * size + i, 5) for i in range(size)] for size in (2, 3, 4)]
    texts = ["\n".join(block), "\n".join(["intro", *block, "outro"]), "\n".join(sum(short, []))]
    texts += ["\n".join([f"before {n}", *short[n % 3], f"after {n}"]) for n in range(60)]
    texts += ["\n".join(["x", *block[3:9], "y"]), "\n".join(["z", *block[7:20]]), None, "", "\n\n", block[0]]
    got = {r.doc_id: r for r in line_dedup.remove_repeated_lines(documents(spark, texts, extra="pair n row")).collect()}
    expected = [texts[0], "intro\noutro", texts[2], *[f"before {n}\nafter {n}" for n in range(60)], "x\ny", "z", None, "", "\n\n", block[0]]
    assert [got[i].text for i in range(len(texts))] == expected
    assert [got[i].n_removed for i in (0, 1, 3, 63)] == [0, 40, 2, 6]


def test_lines_that_repeat_for_good_reasons_stay(spark):
    # Made-up functions that end alike.
    functions = [f"def job_{n}(rows):\n    total = rows[{n}]\n    if total > {n}:\n        return None\n\n\nprint({n})" for n in range(9)]
    texts = [*functions, "a\na\na", "b\na\na\nc", "\n\n\n\n", "\n\n\n\n"]
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(documents(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == texts


def test_only_blocks_that_stand_earlier_go(spark):
    r = random.Random(5)
    pool = [text(i, 4) for i in range(12)] + ["", "}", "end"]
    texts = ["\n".join(r.choices(pool, k=r.randrange(1, 25))) for _ in range(60)]
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(documents(spark, texts)).collect()}
    lines = lambda t: set(t.split("\n"))
    for i, t in enumerate(texts):
        runs = removed_lines(t, got[i])
        pairs = {p for e in texts[:i] for p in zip(e.split("\n"), e.split("\n")[1:])} | set(zip(t.split("\n"), t.split("\n")[1:]))
        assert all(any(x in p for p in pairs) for run in runs for x in run)
    # No line is lost from the corpus.
    assert set().union(*map(lines, texts)) == set().union(*map(lines, got.values()))

