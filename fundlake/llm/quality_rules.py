"""Quality rules: fixed limits on a text, then robust outlier rejection.

Every text is measured once.  Documents within the fixed limits are compared
with others of their language and source: a minimum-covariance-determinant
estimate finds the centre and spread of the closest part of each group, and a
document whose transformed statistics lie too far away by Mahalanobis distance
is rejected.  Everything is built-in expressions and aggregates; a large
language or source is only ever summed up, never gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.llm.tables import read, saved

SPACE = r"[\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"

#: Words of the shortest text within the limits.
LEAST_WORDS = 50

#: What the distance is measured on, with the smallest spread that counts: a
#: statistic that is 0 in most texts would else make any other value extreme.
#: For symbols and lines it is what a few symbols, or one repeated line, make
#: in the shortest text.
FEATURES = {
    "log_words": 0.5,
    "log_word_length": 0.15,
    "symbols_per_word": 3 / LEAST_WORDS,
    "repeated_lines_per_10_words": 10 / LEAST_WORDS,
    "repeated_word_share": 0.1,
}


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` as struct ``row``, and what was measured as ``stats``.

    A null text counts as empty.  ``n_words`` and ``word_chars`` are words split
    at white space and their code points, ``n_symbols`` symbol characters,
    ``n_dup_lines`` lines with a word that equal an earlier line, and
    ``n_repeat_words`` words inside any three-word window that the text holds
    twice or more.  Work per text grows with its length only (n log n).
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    has_word = lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    split = docs.select(
        F.struct("*").alias("row"),
        F.array_remove(F.split(whole, SPACE), "").alias("words"),
        F.regexp_count(whole, F.lit(SYMBOL)).alias("n_symbols"),
        F.transform(F.filter(F.split(whole, "\n"), has_word), lambda x: F.xxhash64(x)).alias("lines"))
    n = F.greatest(F.size("words") - 2, F.lit(0))
    threes = F.arrays_zip(*[F.slice("words", k, n).alias(f"w{k}") for k in (1, 2, 3)])
    hashed = split.select(
        "row", "n_symbols", "lines", F.size("words").alias("n_words"),
        F.length(F.array_join("words", "")).alias("word_chars"),
        F.transform(threes, lambda z: F.xxhash64(z["w1"], z["w2"], z["w3"])).alias("windows"))
    # Windows are put in order, with their places, only where one occurs twice.
    placed = hashed.withColumn("places", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    hash_at = lambda i: F.get("places", i)["h"]
    twice = F.filter("places", lambda p, i: (p["h"] == hash_at(i + 1)) | (p["h"] == hash_at(i - 1)))
    covered = F.aggregate(
        F.sort_array(F.transform(twice, lambda p: p["i"])),
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda s, i: F.struct((i + 3).alias("end"), (s["n"] + i + 3 - F.greatest(i, s["end"])).alias("n")),
        lambda s: s["n"])
    return placed.select("row", F.struct(
        F.col("n_words").cast("long").alias("n_words"),
        F.col("word_chars").cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words")).alias("stats"))


def outside_limits(stats: str = "stats") -> Column:
    """Too short, or more than half of it repeats."""
    s = F.col(stats)
    return (s["n_words"] < LEAST_WORDS) | (100 * s["n_repeat_words"] > 50 * s["n_words"])


def features(stats: str = "stats") -> Column:
    s = F.col(stats)
    n = F.greatest(s["n_words"], F.lit(1)).cast("double")
    return F.array(
        F.log(n), F.log(F.greatest(s["word_chars"], F.lit(1)) / n), s["n_symbols"] / n,
        s["n_dup_lines"] / n * 10, s["n_repeat_words"] / n)


def _moments(x: Column) -> list[Column]:
    """Sums from which mean and covariance follow."""
    d = len(FEATURES)
    return [F.count(F.lit(1)).alias("n")] + [F.avg(x[i]).alias(f"m{i}") for i in range(d)] + [
        F.covar_pop(x[i], x[j]).alias(f"c{i}{j}") for i in range(d) for j in range(i + 1)]


def _factored(groups: DataFrame) -> DataFrame:
    """Centre ``m`` and lower Cholesky factor ``l`` of each group's covariance.

    The smallest spread of each feature is added to the diagonal, so that a
    group whose rows are all alike still has a factor.
    """
    floors = list(FEATURES.values())
    d = len(floors)
    for i in range(d):
        for j in range(i + 1):
            rest = sum((F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)), F.lit(0.0))
            if i == j:
                value = F.sqrt(F.greatest(F.col(f"c{i}{i}") + floors[i] ** 2 - rest, F.lit(floors[i] ** 2)))
            else:
                value = (F.col(f"c{i}{j}") - rest) / F.col(f"l{j}{j}")
            groups = groups.withColumn(f"l{i}{j}", value)
    return groups.select(
        "lang", "source", F.array(*[f"m{i}" for i in range(d)]).alias("m"),
        F.array(*[f"l{i}{j}" for i in range(d) for j in range(i + 1)]).alias("l"))


def _distance(x: Column) -> Column:
    """Squared Mahalanobis distance, by solving with the factor row by row."""
    z: list[Column] = []
    at = 0
    for i in range(len(FEATURES)):
        rest = sum((F.col("l")[at + k] * z[k] for k in range(i)), F.lit(0.0))
        z.append((x[i] - F.col("m")[i] - rest) / F.col("l")[at + i])
        at += i + 1
    return sum((v * v for v in z[1:]), z[0] * z[0])


def robust_verdict(measured: DataFrame, coverage: float = 0.75, steps: int = 2,
                   cutoff: float = 12.0, min_group: int = 50, judged: DataFrame | None = None) -> DataFrame:
    """Adds ``base_failed``, ``distance`` and ``kept`` to measured rows, or to those of ``judged``.

    ``measured`` holds ``row`` (with ``lang`` and ``source``) and ``stats``, and
    is read several times: pass a stored table.  Each concentration step
    re-estimates a group from the ``coverage`` share of rows closest to the last
    estimate.  A row is rejected beyond ``cutoff`` times the group's distance at
    that share.  A language and source with fewer than ``min_group`` rows within
    the limits is judged with the pool of all such small groups; a null language
    or source is a group of its own.  A pool still smaller rejects nothing.
    """
    keys = ["lang", "source"]
    rows = measured.select(
        F.coalesce(F.concat(F.lit("="), F.col("row")["lang"]), F.lit("")).alias("lang"),
        F.coalesce(F.concat(F.lit("="), F.col("row")["source"]), F.lit("")).alias("source"),
        features().alias("x")).where(~outside_limits())
    sizes = saved(rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("size")), "quality-groups")
    pool = lambda df: (df.join(sizes, keys, "left")
                       .withColumns({k: F.when(F.col("size") >= min_group, F.col(k)).otherwise("pool") for k in keys}))
    pooled = pool(rows).select(*keys, "x")
    d = len(FEATURES)
    middle = pooled.groupBy(*keys).agg(*[F.percentile_approx(F.col("x")[i], F.lit(0.5), F.lit(1000)).alias(f"m{i}") for i in range(d)])
    spread = (pooled.join(saved(middle, "quality-medians"), keys)
              .groupBy(*keys, *[f"m{i}" for i in range(d)])
              .agg(*[F.percentile_approx(F.abs(F.col("x")[i] - F.col(f"m{i}")), F.lit(0.5), F.lit(1000)).alias(f"a{i}") for i in range(d)]))
    start = spread.withColumns({f"c{i}{j}": (1.4826 * F.col(f"a{i}")) ** 2 if i == j else F.lit(0.0)
                                for i in range(d) for j in range(i + 1)})
    fitted = saved(_factored(start), "quality-start")
    for step in range(steps + 1):
        near = pooled.join(fitted, keys).select(*keys, "x", "m", "l", _distance(F.col("x")).alias("distance"))
        limits = saved(near.groupBy(*keys, "m", "l").agg(
            F.percentile_approx("distance", F.lit(coverage), F.lit(1000)).alias("limit"),
            F.count(F.lit(1)).alias("rows")), "quality-limits")
        if step < steps:
            closest = near.join(limits.select(*keys, "limit"), keys).where("distance <= limit")
            fitted = saved(_factored(closest.groupBy(*keys).agg(*_moments(F.col("x")))), "quality-fit")
    judged = pool((measured if judged is None else judged).withColumns({k: F.coalesce(F.concat(F.lit("="), F.col("row")[k]), F.lit("")) for k in keys}))
    judged = judged.join(limits, keys, "left").withColumn("distance", _distance(features()))
    # In a group of near-identical texts the limit would be next to nothing.
    far = (F.col("rows") >= min_group) & (F.col("distance") > cutoff * F.greatest("limit", F.lit(1.0)))
    failed = outside_limits()
    return judged.select("row", "stats", "distance", failed.alias("base_failed"),
                         (~failed & ~F.coalesce(far, F.lit(False))).alias("kept"))


def _slim(measured: DataFrame) -> DataFrame:
    return saved(measured.withColumn("row", F.col("row").dropFields("text")), "quality-statistics")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Statistics and verdict of every document."""
    docs = read(spark, root, "documents").select("doc_id", "lang", "source", "text")
    return robust_verdict(_slim(text_statistics(docs))).select("row.doc_id", "stats.*", "base_failed", "kept")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, unchanged.

    Null, empty and blank texts have no words and go.  ``docs`` is read twice: texts
    are measured again when they are judged, so that no copy of them is stored.
    """
    measured = text_statistics(docs)
    # No filter moves below a generator.  The limits on repeated words would otherwise be tested
    # where the text is split, and sort its windows again for every single window.
    once = measured.select(F.inline(F.array(F.struct("row", "stats"))))
    return robust_verdict(_slim(measured), judged=once).where("kept").select("row.*")
