"""Find secrets in texts: known forms, and strings that look random.

Known forms are assignments to names such as ``password``, cloud access keys and
long hexadecimal strings.  Other long strings are tested for randomness.  Their
likely encoding (hexadecimal, base 36, 62 or 64) gives the alphabet, and a battery of
three tests measures how far the string is from even, independent draws: chi-squared
uniformity over kinds of characters, runs of one kind, and serial correlation of
vowels.  Random strings depart by about 0, with a spread of 1; names made of words
depart further, the longer they are.

A model of such ordinary names gives the chance that one of them looks as random as a
string does.  False-discovery control per length class then sets the cut: of the
distinct strings reported, at most the share ``false_alarms`` is ordinary.

All of it is DataFrame functions.  The cuts come from a histogram with a fixed number
of cells, so no step sorts or gathers the strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.llm.frames import bind, read_table, stored

#: Names that hold secrets, in either case, and what is assigned to them.
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
OPAQUE = r"[A-Za-z0-9+/_=-]{20,}"
LOWER, DIGITS, SIGNS = "abcdefghijklmnopqrstuvwxyz", "0123456789", "+/-_"
#: The letters that words use most; the other letters are as frequent in random strings.
FREQUENT = "acdeilnorstu"
VOWELS = "aeiou"
#: How far ordinary names of n characters depart from randomness, on average, over sqrt(n).
ORDINARY = {"hex": 0.6, "base36": 0.8, "base62": 0.95, "base64": 0.95}
#: The spread of that departure, over sqrt(n).
ORDINARY_SPREAD = 0.15
# Evidence against an ordinary name, -log10(p), is counted in steps of 1/STEPS up to TOP.
STEPS, TOP = 50, 16
# Matches are handled in runs of this length, so that time doesn't grow with their square.
RUN = 128


def _runs(items: Column) -> Column:
    """An array cut into arrays of ``RUN`` items; empty for an empty array."""
    count = F.ceil(F.size(items) / RUN).cast("int")
    return F.when(count > 0, F.transform(F.sequence(F.lit(0), F.greatest(count, F.lit(1)) - 1), lambda i: F.slice(items, i * RUN + 1, RUN))
                  ).otherwise(F.slice(F.array(items), 1, 0))


def spans(text: str, pattern: str, kind: str, value: Column | None = None, least: int = 0) -> Column:
    """Leftmost non-overlapping matches as structs ``start``, ``end``, ``kind``, ``found``.

    Positions count code points.  With ``value``, the group values of the matches,
    those with fewer than ``least`` characters are left out.
    """
    matches = F.regexp_extract_all(F.col(text), F.lit(pattern), F.lit(0))
    gaps = F.split(F.col(text), pattern, -1)
    parts = F.arrays_zip(F.transform(gaps, F.length).alias("gap"), matches.alias("found"), (value if value is not None else matches).alias("value"))
    empty = F.array().cast("array<struct<start:int,end:int,found:string,value:string>>")
    width = lambda p: p["gap"] + F.coalesce(F.length(p["found"]), F.lit(0))

    def place(at: Column, items: Column) -> Column:
        return F.aggregate(
            items, F.struct(at.alias("at"), empty.alias("out")),
            lambda acc, p: F.when(p["found"].isNull(), acc).otherwise(F.struct(
                (acc["at"] + width(p)).alias("at"),
                F.concat(acc["out"], F.array(F.struct(
                    (acc["at"] + p["gap"]).alias("start"), (acc["at"] + width(p)).alias("end"),
                    p["found"].alias("found"), p["value"].alias("value")))).alias("out"))),
            lambda acc: acc["out"])

    def place_all(runs: Column) -> Column:
        starts = F.aggregate(runs, F.array(F.lit(0)), lambda acc, r: F.concat(
            acc, F.array(F.aggregate(r, F.element_at(acc, -1), lambda n, p: n + width(p)))))
        return F.flatten(F.transform(F.arrays_zip(runs.alias("items"), F.slice(starts, 1, F.size(runs)).alias("at")),
                                     lambda r: place(r["at"], r["items"])))

    run = bind(bind(parts, _runs), place_all)
    kept = F.filter(run, lambda s: F.length(s["value"]) >= least)
    named = F.transform(kept, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(kind).alias("kind"), s["found"].alias("found")))
    none = F.array().cast("array<struct<start:int,end:int,kind:string,found:string>>")
    return F.when(F.col(text).rlike(pattern), named).otherwise(none)


def encoding(string: Column) -> Column:
    """The narrowest encoding a string fits; null for plain words and numbers."""
    plain = string.rlike("^([A-Za-z]?[a-z]*|[A-Z]*|[0-9]*)$") | string.rlike("^([A-Za-z]?[a-z]+[-_/=+]*)+$")
    return (
        F.when(plain, None)
        .when(string.rlike("^([0-9a-f]+|[0-9A-F]+)$"), "hex")
        .when(string.rlike("^([0-9a-z]+|[0-9A-Z]+)$"), "base36")
        .when(string.rlike("^[0-9A-Za-z]+$"), "base62").otherwise("base64")
    )


def _tail(z: Column) -> Column:
    """-log10 of a standard normal's upper tail beyond z >= 0, within a few percent."""
    z = F.greatest(z, F.lit(0.0))
    return (0.6931 + 0.717 * z + 0.416 * z * z) / 2.302585


RARE = "".join(c for c in LOWER if c not in FREQUENT)
#: Kinds of characters, and how many of each kind an encoding has.  Base 64 has two signs, written in either of two ways.
KINDS_OF_CHARACTERS = {"digits": DIGITS, "often": FREQUENT, "seldom": RARE, "caps_often": FREQUENT.upper(), "caps_seldom": RARE.upper(), "signs": SIGNS}
SIZES = {
    "hex": (10, 4, 2, 0, 0, 0),
    "base36": (10, 12, 14, 0, 0, 0),
    "base62": (10, 12, 14, 12, 14, 0),
    "base64": (10, 12, 14, 12, 14, 2),
}


def _measure(strings: DataFrame) -> DataFrame:
    """Counts that the three tests need, one column each, for the strings in ``_text``."""
    count = lambda letters: F.length("_text") - F.length(F.translate("_text", letters, ""))
    groups = [(DIGITS, "0"), (LOWER, "a"), (LOWER.upper(), "A"), (SIGNS, "+")]
    everything = LOWER + LOWER.upper() + DIGITS + SIGNS
    d = strings.select(
        "*", F.length("_text").cast("double").alias("_n"), *(count(letters).alias(f"_{kind}") for kind, letters in KINDS_OF_CHARACTERS.items()),
        F.translate("_text", "".join(g for g, _ in groups), "".join(name * len(g) for g, name in groups)).alias("_shape"),
        F.translate("_text", everything, "".join("v" if c.lower() in VOWELS else "c" for c in everything)).alias("_sound"))
    letters = lambda c: F.length(F.translate(c, "c", ""))
    return d.withColumns({
        "_changes": F.length(F.regexp_replace("_shape", r"(.)\1+", "$1")) - 1,
        "_vowels": letters(F.col("_sound")),
        "_pairs": letters(F.col("_sound")) - letters(F.regexp_replace("_sound", "v+", "v")),
        "_ends": F.col("_sound").startswith("v").cast("int") + F.col("_sound").endswith("v").cast("int"),
    })


def _uneven_and_runs(code: str) -> Column:
    """Chi-squared over kinds of characters, and too few runs of digits, small letters, capitals or signs."""
    n, sizes = F.col("_n"), SIZES[code]
    total, free = sum(sizes), sum(x > 0 for x in sizes) - 1
    chi = sum(F.col(f"_{kind}") * F.col(f"_{kind}") * (total / size) for kind, size in zip(KINDS_OF_CHARACTERS, sizes) if size) / n - n
    uneven = (F.pow(F.greatest(chi, F.lit(0.0)) / free, F.lit(1 / 3)) - (1 - 2 / (9 * free))) / (2 / (9 * free)) ** 0.5
    shares = [x / total for x in (sizes[0], sizes[1] + sizes[2], sizes[3] + sizes[4], sizes[5])]
    same, thrice = sum(x**2 for x in shares), sum(x**3 for x in shares)
    spread = F.sqrt((n - 1) * (same * (1 - same)) + (n - 2) * (2 * (thrice - same**2)))
    return uneven + ((n - 1) * (1 - same) - F.col("_changes")) / spread


def _serial() -> Column:
    """Serial correlation of vowels: words change between vowels and consonants more often than chance does."""
    n, v = F.col("_n"), F.col("_vowels")
    covariance = F.col("_pairs") - v / n * (2 * v - F.col("_ends")) + (n - 1) * v * v / (n * n)
    return F.when((v > 0) & (v < n), -(covariance / (v * (1 - v / n)) + 1 / n) * F.sqrt(n)).otherwise(0.0)


def evidence_of_randomness(strings: DataFrame) -> DataFrame:
    """Add ``evidence`` to rows with ``found`` and ``code``.

    It is -log10 of the chance that an ordinary name of this length and encoding looks
    at least as random.
    """
    bare = F.translate(F.rtrim(F.translate("found", "=", " ")), " ", "+")
    small = F.col("code").isin("hex", "base36")
    d = _measure(strings.withColumn("_text", F.when(small, F.lower(bare)).otherwise(bare)))
    by_code = lambda value: F.coalesce(*(F.when(F.col("code") == code, value(code)) for code in SIZES))
    d = d.withColumn("_departure", (by_code(_uneven_and_runs) + _serial()) / 3**0.5)
    beyond = (by_code(lambda code: F.lit(ORDINARY[code])) - F.col("_departure") / F.sqrt("_n")) / ORDINARY_SPREAD
    return d.withColumn("evidence", F.when(F.col("_n") > 2, _tail(beyond)).otherwise(0.0)).select(*strings.columns, "evidence")


def _length_class(length: Column) -> Column:
    return F.when(length < 24, 0).when(length < 32, 1).when(length < 64, 2).otherwise(3)


def report_cuts(tested: DataFrame, share: float) -> dict[int, int]:
    """Per length class, the least evidence step at which a string is reported (Benjamini-Hochberg).

    Copies of a string count once.
    """
    cells = tested.select("class", "step", "digest").distinct().groupBy("class", "step").count().collect()  # 4 classes of STEPS * TOP + 1 cells at most
    cuts = {}
    for c in {r["class"] for r in cells}:
        mine = {r["step"]: r["count"] for r in cells if r["class"] == c}
        total, beyond = sum(mine.values()), 0
        for step in sorted(mine, reverse=True):
            beyond += mine[step]
            if 10 ** (-step / STEPS) <= share * beyond / total:
                cuts[c] = step
    return cuts


def _apart(strings: Column, known: Column) -> Column:
    """The ``strings`` that overlap no span of ``known``; both are sorted by start."""
    overlap = lambda s, start, end: (s["start"] < end) & (start < s["end"])
    clear = lambda items: bind(
        F.filter(known, lambda s: overlap(s, items[0]["start"], F.element_at(items, -1)["end"])),
        lambda near: F.filter(items, lambda o: ~F.exists(near, lambda s: overlap(s, o["start"], o["end"]))))
    return F.flatten(F.transform(_runs(strings), clear))


def scan(docs: DataFrame, *, key: str = "doc_id", text: str = "text", false_alarms: float = 0.05) -> DataFrame:
    """One row per document: ``key`` and ``secrets``, structs of ``start``, ``end``, ``kind``.

    Kinds are ``assign``, ``access``, ``hex`` and, for strings that look random and
    overlap none of the others, ``random``; sorted by start, then in this order.
    Null texts have none.
    """
    t = docs.select(F.col(key).alias("k"), F.coalesce(F.col(text), F.lit("")).alias("t"))
    found = t.select(
        "k", spans("t", ASSIGN, "assign", F.regexp_extract_all("t", F.lit(ASSIGN), F.lit(2)), 12).alias("assigned"),
        F.concat(spans("t", ACCESS, "access"), spans("t", HEX, "hex")).alias("others"), spans("t", OPAQUE, "random").alias("opaque"))
    # Access keys and hexadecimal strings lie within one opaque string, assignments may not.
    free = F.filter("opaque", lambda o: encoding(o["found"]).isNotNull() & ~o["found"].rlike(f"{ACCESS}|{HEX}"))
    bare = F.transform(F.concat("assigned", "others"), lambda s: F.struct(s["start"], s["end"], s["kind"]))
    found = stored(found.select(
        F.monotonically_increasing_id().alias("row"), "k", bare.cast("array<struct<start:int,end:int,kind:string>>").alias("known"),
        bind(F.struct(free.alias("free"), F.col("assigned")), lambda x: _apart(x["free"], x["assigned"])).alias("opaque")), "secret-spans")
    strings = found.select("row", F.explode("opaque").alias("o")).select("row", "o.*").withColumn("code", encoding(F.col("found")))
    tested = evidence_of_randomness(strings).select(
        "row", "start", "end", "kind", F.xxhash64("found").alias("digest"), _length_class(F.length("found")).alias("class"),
        F.floor(F.least("evidence", F.lit(TOP)) * STEPS).cast("int").alias("step"))
    tested = stored(tested, "tested-strings")
    reported = F.lit(False)
    for c, step in report_cuts(tested, false_alarms).items():
        reported = reported | ((F.col("class") == c) & (F.col("step") >= step))
    random = tested.filter(reported).groupBy("row").agg(F.collect_list(F.struct("start", "end", "kind")).alias("random"))
    both = F.concat("known", F.coalesce("random", F.array().cast("array<struct<start:int,end:int,kind:string>>")))
    return found.join(random, "row", "left").select(F.col("k").alias(key), in_order(both).alias("secrets"))


KINDS = ("assign", "access", "hex", "random")


def in_order(secrets: Column) -> Column:
    """Spans sorted by start, then by kind in the order of ``KINDS``."""
    kinds = F.array(*map(F.lit, KINDS))
    ranked = F.array_sort(F.transform(secrets, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(kinds, s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.transform(ranked, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))


def as_text(secrets: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, spans and a digest of the secrets in every document."""
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    return scan(read_table(spark, tables_dir, "documents")).select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(as_text(known), 256).alias("base_sha256"), as_text(F.col("secrets")).alias("spans"))
