"""Mixing sources to target weights, with as little repetition as possible.

Documents may belong to several sources. They are summed up by the set of
sources they belong to, and a min-cost flow routes the words of each set to the
sources' quotas, each further repetition costing more than the one before.
Within a set, documents are drawn in a seeded order up to its amount.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slabstat.llm.store import read_table, written

REPEATS = 3
WEIGHTS = (5.0, 2.0, 1.0)
STEP_BITS = 12  # the drawing order is cut into so many bits at a time
STEPS = 4
FILLS = 3  # single documents that close the last gap of a set


def route(sets: Sequence[tuple[Sequence, float]], quotas: dict, repeats: int = REPEATS) -> list[float]:
    """Words taken from each set (members, words), so that every source gets
    its quota as far as its sets allow, at the least repetition cost.

    Successive shortest paths; the n-th repetition of a word costs n.
    """
    source, sink = 0, 1
    names = {q: 2 + len(sets) + i for i, q in enumerate(quotas)}
    out: list[list[int]] = [[] for _ in range(2 + len(sets) + len(quotas))]
    to, room, cost = [], [], []

    def edge(a: int, b: int, size: float, price: float) -> None:
        for x, y, r, c in ((a, b, size, price), (b, a, 0.0, -price)):
            out[x].append(len(to))
            to.append(y)
            room.append(r)
            cost.append(c)

    for i, (members, words) in enumerate(sets):
        for n in range(repeats):
            edge(source, 2 + i, float(words), float(n))
        for m in members:
            edge(2 + i, names[m], float("inf"), 0.0)
    for q, size in quotas.items():
        edge(names[q], sink, float(size), 0.0)
    while True:
        far, by, queue = [float("inf")] * len(out), [-1] * len(out), deque([source])
        far[source] = 0.0
        while queue:
            at = queue.popleft()
            for e in out[at]:
                if room[e] > 1e-6 and far[at] + cost[e] < far[to[e]] - 1e-9:
                    far[to[e]], by[to[e]] = far[at] + cost[e], e
                    queue.append(to[e])
        if by[sink] < 0:
            return [sum(room[e] for e in out[2 + i] if to[e] == source) for i in range(len(sets))]
        path, at = [], sink
        while at != source:
            path.append(by[at])
            at = to[by[at] ^ 1]
        most = min(room[e] for e in path)
        for e in path:
            room[e] -= most
            room[e ^ 1] += most


def shared_out(sizes: dict, weights: dict, repeats: int = REPEATS) -> dict:
    """Each source's quota: all words shared by weight, none above `repeats`
    times its own size; what is over goes to the others by their weights."""
    quotas, left, open_ = {}, float(sum(sizes.values())), set(sizes)
    while open_:
        unit = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if weights[s] * unit > repeats * sizes[s]}
        for s in full or open_:
            quotas[s] = float(repeats * sizes[s]) if full else weights[s] * unit
        left -= sum(quotas[s] for s in full)
        open_ = open_ - full if full else set()
    return quotas


def n_words(text: Column) -> Column:
    """Runs between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def _sized(docs: DataFrame, members: Column, seed: int) -> DataFrame:
    """`docs` with one more column `mix`: the sorted sources, the size in words
    and a seeded draw from 0 to 2**48 that orders the documents."""
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id").cast("long"), F.col("text").cast("string")),
                                64 - STEPS * STEP_BITS)
    return docs.withColumn("mix", F.struct(F.array_distinct(F.array_sort(members)).alias("sources"),
                                           n_words(F.col("text")).alias("size"), draw.alias("draw")))


def _cut_offs(rows: DataFrame, rest: dict[int, float]) -> tuple[dict[int, int], dict[int, float]]:
    """By set: the draw below which documents add up to `rest` words at most,
    and what is then missing. Each step sums one range of draws in 2**12 parts
    and goes on within the part where the amount is reached."""
    spark = rows.sparkSession
    cut = {k: 0 for k in rest}
    for step in range(STEPS):
        shift = (STEPS - 1 - step) * STEP_BITS
        now = spark.createDataFrame([(k, cut[k], float(rest[k])) for k in rest], "kind int, low long, rest double")
        inside = rows.join(F.broadcast(now), "kind").filter(
            (F.col("draw") >= F.col("low")) & (F.col("draw") < F.col("low") + (1 << shift + STEP_BITS)))
        parts = inside.groupBy("kind", "rest", F.shiftright("draw", shift).alias("part")).agg(F.sum("size").alias("size"))
        upto = parts.selectExpr("*", "sum(size) over (partition by kind order by part) as total")
        ends = upto.groupBy("kind").agg(
            F.min(F.when(F.col("total") > F.col("rest"), F.struct("part", (F.col("total") - F.col("size")).alias("before")))).alias("end"),
            F.max("part").alias("last"), F.max("total").alias("total")).collect()
        for r in ends:
            part, before = (r.end.part, r.end.before) if r.end else (r.last + 1, r.total)
            cut[r.kind], rest[r.kind] = part << shift, rest[r.kind] - before
            if not r.end:
                rest[r.kind] = max(0.0, rest[r.kind])
    return cut, rest


def plan(rows: DataFrame, weights: dict | None = None, repeats: int = REPEATS) -> DataFrame:
    """(sources, source_size, target, times, below, extra): how often every
    document of a set is taken, the draw below which it is taken once more, and
    single draws that are taken once more, too.

    `rows` has sources, size and draw. The sets of sources are few and are
    planned on the driver. Without `weights`, sources in order of their code
    points, null last, weigh 5, 2, 1, 5, ...
    """
    sets = rows.groupBy("sources").agg(F.sum("size").alias("size")).collect()
    sets = sorted(((tuple(r.sources), r.size) for r in sets), key=lambda s: [(x is None, x or "") for x in s[0]])
    sizes: dict = {}
    for members, size in sets:
        for m in members:
            sizes[m] = sizes.get(m, 0) + size
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = weights or {s: WEIGHTS[i % len(WEIGHTS)] for i, s in enumerate(order)}
    total = sum(size for _, size in sets)
    quotas = shared_out(sizes, weights, repeats)
    scale = total / (sum(quotas.values()) or 1)
    quotas = {s: min(q * scale, repeats * sizes[s]) for s, q in quotas.items()}
    taken = [min(t, repeats * size) for t, (_, size) in zip(route(sets, quotas, repeats), sets)]
    times = [min(repeats, int(t / size + 1e-9)) if size else 0 for t, (_, size) in zip(taken, sets)]
    spark = rows.sparkSession
    member = "array<string>"
    kinds = spark.createDataFrame([(list(m), i) for i, (m, _) in enumerate(sets)], f"sources {member}, kind int")
    small = written(rows.join(F.broadcast(kinds), "sources").select("kind", "size", "draw"), "mix-sizes")
    cut, gap = _cut_offs(small, {i: max(0.0, taken[i] - times[i] * size) for i, (_, size) in enumerate(sets)})
    extra: dict[int, list[int]] = {i: [] for i in cut}
    for _ in range(FILLS):
        now = spark.createDataFrame([(i, cut[i], gap[i], extra[i]) for i in cut if gap[i] >= 1 and times[i] < repeats],
                                    "kind int, below long, gap double, extra array<long>")
        fits = small.join(F.broadcast(now), "kind").filter("draw >= below and size > 0 and size < 2 * gap and not array_contains(extra, draw)")
        for r in fits.groupBy("kind").agg(F.min(F.struct(F.abs(F.col("size") - F.col("gap")), "draw", "size")).alias("best")).collect():
            extra[r.kind].append(r.best.draw)
            gap[r.kind] -= r.best["size"]
    return spark.createDataFrame(
        [(list(m), sizes[m[0]] if len(m) == 1 else None, quotas[m[0]] if len(m) == 1 else None, times[i], cut[i], extra[i])
         for i, (m, _) in enumerate(sets)],
        f"sources {member}, source_size long, target double, times int, below long, extra array<long>")


def _applied(rows: DataFrame, plan: DataFrame, name: str) -> DataFrame:
    """`rows` with how often each is taken. The plan has a row for each set of
    sources, all of which the driver held."""
    more = (F.col("mix.draw") < F.col("plan.below")) | F.array_contains("plan.extra", F.col("mix.draw"))
    packed = F.broadcast(plan.select(F.struct("*").alias("plan")))
    return rows.join(packed, F.col("mix.sources") == F.col("plan.sources")) \
        .withColumn(name, F.col("plan.times") + more.cast("int"))


def mixed(docs: DataFrame, members: Column | None = None, weights: dict | None = None, seed: int = 11) -> DataFrame:
    """The rows of `docs` that the mix takes, with `repeats`, how often.

    `members` is an array column with the sources of a document, by default its
    `source` alone. Null is a source like any other; documents without words
    are not taken. Rows that repeat id and text share their draw. A column
    named `repeats` is replaced.
    """
    members = F.array(F.col("source").cast("string")) if members is None else members
    packed = docs.drop("repeats").withColumn("doc", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c.lower() != "repeats"]))
    rows = _sized(packed.withColumn("members", members).select("doc", "doc.doc_id", "doc.text", "members"), F.col("members"), seed)
    small = written(rows.select("mix.*"), "mix-draws")
    return _applied(rows, plan(small, weights), "repeats").filter("repeats > 0 and mix.size > 0").select("doc.*", "repeats")


def mixing_report(spark: SparkSession, root: str) -> DataFrame:
    """Every stored document with its size in words, its source's size and
    target, and the words that the mix takes of it, repeats counted."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "source")
    rows = written(_sized(docs, F.array(F.col("source").cast("string")), seed=11).select("doc_id", "mix"), "mix-draws")
    return _applied(rows, plan(rows.select("mix.*")), "times").select(
        "doc_id", "mix.size", "plan.source_size", "plan.target", (F.col("mix.size") * F.col("times")).alias("taken"))
