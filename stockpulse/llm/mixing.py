"""Mix sources to target weights by hierarchical budgeting.

Sources form a tree, by default domain, language, source.  A token budget flows
from the root to the leaves in proportion to the weights.  A node that can't use
its share, because its texts repeated for ``epochs`` passes hold fewer tokens,
leaves the rest to its siblings; only what all of them can't use had already gone
to the siblings of their parent.  Each leaf then takes whole passes over its
documents and, from one more pass in a seeded order of its own, the longest prefix
that fits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockpulse.llm.frames import fresh_name, join_on, numbered, read_table, stored

# Each leaf's seeded order is cut into this many ranges, so that no task has to
# sort a whole leaf.
RANGES = 4096


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_budget(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Split ``budget`` of each parent among its rows by ``weight``, none above its ``cap``.

    Adds ``share``.  Children fill up in the order of cap to weight; one that is
    full leaves the rest to the others, so the split is found in a single sort.
    """
    order = Window.partitionBy(*parent).orderBy(F.col("cap") / F.col("weight"), "cap", "node")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    rest = F.col("budget") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    level = rest / F.sum("weight").over(after)
    # Water rises evenly: the first child that isn't full sets the level for all after it.
    nodes = nodes.withColumn("_full", F.col("cap") <= level * F.col("weight")).withColumn("_level", level)
    first = F.min(F.when(~F.col("_full"), F.struct((F.col("cap") / F.col("weight")).alias("r"), "cap", "node", "_level")))
    common = first.over(Window.partitionBy(*parent))["_level"]
    return nodes.withColumn("share", F.when(F.col("_full"), F.col("cap")).otherwise(common * F.col("weight"))).drop("_full", "_level")


def leaf_budgets(leaves: DataFrame, levels: list[str], budget: float, epochs: int, weights: dict[tuple, float]) -> DataFrame:
    """Add ``budget`` to leaves (``levels`` columns and ``tokens``).

    ``weights`` maps paths from the root, such as ``("web", "en")``, to weights
    among siblings; paths without one weigh 1, and a weight of 0 excludes a subtree.
    """
    def weight(depth: int) -> Column:
        found = F.lit(1.0)
        for path, w in weights.items():
            if len(path) == depth:
                hit = F.lit(True)
                for column, value in zip(levels, path):
                    hit = hit & F.col(column).eqNullSafe(F.lit(value))
                found = F.when(hit, F.lit(float(w))).otherwise(found)
        return found

    for depth in range(1, len(levels) + 1):
        leaves = leaves.filter(weight(depth) > 0)
    caps = leaves.withColumn("cap", F.col("tokens") * F.lit(float(epochs))).filter("cap > 0")
    shares = None
    for depth in range(1, len(levels) + 1):
        path = levels[:depth]
        nodes = caps.groupBy(*path).agg(F.sum("cap").alias("cap")).withColumn("weight", weight(depth))
        nodes = nodes.withColumn("node", F.struct(*path))
        if shares is None:
            nodes = nodes.withColumn("budget", F.lit(float(budget))).withColumn("_root", F.lit(0))
            nodes = share_budget(nodes, ["_root"])
        else:
            above = shares.withColumnRenamed("share", "budget")
            nodes = share_budget(join_on(nodes, above, path[:-1]), path[:-1])
        shares = nodes.select(*path, "share")
    return shares


def choose_copies(docs: DataFrame, levels: list[str], *, tokens: str, budget: float | None = None, epochs: int = 4,
                  weights: dict[tuple, float] | None = None, seed: int = 0) -> DataFrame:
    """How often each row is taken: adds ``copies`` (0 and up) to ``docs``.

    ``budget`` is in tokens and defaults to what ``docs`` holds.  The seeded order
    hashes all columns, so give the key, the levels and the token count only.  Rows alike in every column are tied and
    taken together, if all fit.  Null levels form a node of their own; rows without
    tokens are taken once per whole pass.
    """
    order = docs.withColumn("_place", F.xxhash64(F.lit(seed), *docs.columns))
    order = order.withColumn("_range", F.shiftrightunsigned("_place", 52).cast("int"))
    parts = stored(order.groupBy(*levels, "_range").agg(F.sum(tokens).alias("tokens")), "mix-ranges")
    leaves = parts.groupBy(*levels).agg(F.sum("tokens").alias("tokens"))
    total = budget if budget is not None else (parts.agg(F.sum("tokens")).first()[0] or 0)
    shares = leaf_budgets(leaves, levels, total, epochs, weights or {})

    plan = join_on(leaves, shares, levels, "left").withColumn("share", F.coalesce("share", F.lit(0.0)))
    # A share may miss a whole number of passes by rounding; half a token is none.
    passes = F.when(F.col("tokens") > 0, F.floor((F.col("share") + 0.5) / F.col("tokens"))).otherwise(0)
    plan = plan.withColumn("passes", passes.cast("int")).select(
        *levels, "passes", F.floor(F.col("share") + 0.5 - F.col("passes") * F.col("tokens")).alias("rest"))
    before = Window.partitionBy(*levels).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = parts.select(*levels, "_range", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("_before"))
    cuts = join_on(sums, plan, levels).select(*levels, "_range", "passes", (F.col("rest") - F.col("_before")).alias("_room"))
    marked = join_on(order, stored(cuts, "mix-cuts"), [*levels, "_range"])
    upto = F.sum(tokens).over(Window.partitionBy(*levels, "_range").orderBy("_place"))
    return marked.withColumn("copies", F.col("passes") + (upto <= F.col("_room")).cast("int")).select(*docs.columns, "copies")


def length_domain(text: str = "text") -> Column:
    """A stand-in for a domain where a table has none: short notes, pages and long reads."""
    n = F.coalesce(F.length(text), F.lit(0))
    return F.when(n < 500, "note").when(n < 10_000, "page").otherwise("long")


#: Long reads and pages carry most of the mixture, in equal parts by language and source.
WEIGHTS = {("note",): 1.0, ("page",): 5.0, ("long",): 4.0}
LEVELS = ["domain", "lang", "source"]


def mixed_copies(docs: DataFrame, key: str, **options) -> DataFrame:
    """``key``, domain, lang, source, tokens and copies for each document."""
    slim = docs.select(key, length_domain().alias("domain"), "lang", "source", word_count("text").alias("tokens"))
    return choose_copies(stored(slim, "mix-sizes"), LEVELS, tokens="tokens", **options)


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixture itself: every document as many times as it is taken, with all its columns.

    Null and wordless texts have no tokens and are taken once per whole pass; no rows give no rows.
    """
    row = fresh_name(docs, "_row")
    rows = numbered(docs, row)
    copies = mixed_copies(rows, row, **options).filter("copies > 0").select(
        row, F.explode(F.sequence(F.lit(1), "copies")).alias(fresh_name(rows, "_copy")))
    return rows.join(copies, row).select(*docs.columns)


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document enters a mixture as large as the corpus, in at most 4 passes."""
    return mixed_copies(read_table(spark, tables_dir, "documents"), "doc_id", weights=WEIGHTS, epochs=4, seed=42)
