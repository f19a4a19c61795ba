"""Small made-up tables for the corpus operators' tests."""

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "red green blue tree house river stone light dark small large open close north south".split()


def text(seed: int, words: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + str(r.randrange(30)) for _ in range(words))


def documents(spark, texts, ids=None, extra=""):
    """Rows of ``documents``; ``extra`` names more columns, to clash with an operator's own."""
    ids = range(len(texts)) if ids is None else ids
    rows = [(i, t, "en" if n % 2 else None, f"s{n % 3}", len(t or "")) for n, (i, t) in enumerate(zip(ids, texts))]
    df = spark.createDataFrame(rows, DOCUMENTS)
    for name in extra.split():
        df = df.selectExpr("*", f"n_chars AS {name}")
    return df


def odd_texts() -> list:
    """Nulls, blanks, repeated and very long texts, and white space of every kind."""
    long = text(1, 30_000)
    return [None, "", "   \n\t ", "one", "One", "one", long, long + " end", text(2, 60), text(2, 60).upper(),
            text(2, 60) + "\n" + text(3, 40), "a\x0bb\x0cc\rd e", "été 中文 😀 ß", text(3, 40), None, text(4, 200) + " x",
            text(4, 200) + " y", text(4, 200),
            # Made up for the tests: control characters that are part of words.
            text(5, 30).replace("1", "\x00").replace("2", "\x08").replace("3", "\x1b") + " \x1f \x1c" + text(5, 30)]
