"""Quality rules for texts: fixed limits, then robust multivariate outliers.

Texts that pass the fixed limits are compared with texts of the same language
and source. A text's statistics are transformed to a short vector; each group's
centre and scatter come from the minimum covariance determinant, the half or
more of the group that lies closest together, so junk does not widen them; a
text too far from the centre, by Mahalanobis distance, is rejected. Everything
is built from SQL functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talkshelf.llm.storage import stored
from talkshelf.sources.tables import read_table

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5
VECTOR = ("length", "word_length", "symbols", "repeats")
#: Least standard deviation of each part of the vector: differences well below it say nothing.
FLOORS = (1.5, 0.1, 0.5, 0.5)
DISTANCE_BINS = 16  # per doubling of the squared distance


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of WINDOW words found at least twice."""
    def covered(hashes: Column) -> Column:
        windows = F.transform(
            F.slice(hashes, 1, F.size(hashes) - (WINDOW - 1)),
            lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, WINDOW)]))
        return _let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), among(w)).otherwise(0))

    def among(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def count(p: Column) -> Column:
            twice = F.filter(p, lambda x, k: F.coalesce(x["h"] == F.get(p, k - 1)["h"], F.lit(False))
                             | F.coalesce(x["h"] == F.get(p, k + 1)["h"], F.lit(False)))
            spans = F.transform(twice, lambda x: F.sequence(x["i"], x["i"] + (WINDOW - 1)))
            return F.size(F.array_distinct(F.flatten(spans)))

        return _let(placed, count)

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) >= WINDOW, _let(hashes, covered)).otherwise(0)


def text_statistics(text: Column) -> Column:
    """A struct of word and line counts; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    words = F.filter(F.split(text, WHITE_SPACE), lambda w: w != "")
    return _let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        _let(lines, lambda v: F.size(v) - F.size(F.array_distinct(v))).cast("long").alias("n_dup_lines"),
        _repeated_words(w).cast("long").alias("n_repeat_words"),
    ))


def _vector() -> list[Column]:
    n = F.greatest(F.col("n_words"), F.lit(1))
    return [
        F.log1p("n_words"),
        F.log1p(F.col("word_chars") / n),
        F.log1p(100 * F.col("n_symbols") / n),
        F.log1p(100 * (F.col("n_repeat_words") + F.col("n_dup_lines")) / n),
    ]


def _chi_square(x: float, degrees: int) -> float:
    """Distribution function for an even number of degrees of freedom."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(degrees // 2))


def _chi_square_quantile(p: float, degrees: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(100):
        mid = (low + high) / 2
        low, high = (mid, high) if _chi_square(mid, degrees) < p else (low, mid)
    return high


def _scatter(groups: DataFrame, scale: float) -> DataFrame:
    """Adds the inverse Cholesky factor ``w{i}{j}`` of the covariances ``c{i}{j}``, and ``log_det``."""
    p = len(VECTOR)
    for i in range(p):
        for j in range(i + 1):
            value = F.col(f"c{i}{j}") * scale
            if i == j:
                value = F.greatest(value, F.lit(0.0)) + FLOORS[i] ** 2
            for k in range(j):
                value = value - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            groups = groups.withColumn(f"l{i}{j}", F.sqrt(F.greatest(value, F.lit(1e-9))) if i == j else value / F.col(f"l{j}{j}"))
    for i in range(p):
        for j in range(i + 1):
            if i == j:
                value = 1 / F.col(f"l{i}{i}")
            else:
                value = -sum(F.col(f"l{i}{k}") * F.col(f"w{k}{j}") for k in range(j, i)) / F.col(f"l{i}{i}")
            groups = groups.withColumn(f"w{i}{j}", value)
    det = sum(F.log(F.col(f"l{i}{i}")) for i in range(p))
    keep = ["lang", "source", *[f"m{i}" for i in range(p)], *[f"w{i}{j}" for i in range(p) for j in range(i + 1)]]
    return groups.select(*keep, det.alias("log_det"))


def _distance(rows: DataFrame, groups: DataFrame, how: str = "left") -> DataFrame:
    """Adds the offsets ``d0..`` from the group's centre and the squared Mahalanobis distance ``far``."""
    p = len(VECTOR)
    g = groups.withColumnsRenamed({"lang": "_lang", "source": "_source"}).drop("log_det")
    both = rows.join(g, rows["lang"].eqNullSafe(g["_lang"]) & rows["source"].eqNullSafe(g["_source"]), how)
    both = both.withColumns({f"d{i}": F.col(f"x{i}") - F.col(f"m{i}") for i in range(p)})
    far = sum(F.pow(sum(F.col(f"w{i}{j}") * F.col(f"d{j}") for j in range(i + 1)), 2) for i in range(p))
    return both.withColumn("far", far).select(*rows.columns, *[f"m{i}" for i in range(p)], *[f"d{i}" for i in range(p)], "far")


def robust_groups(rows: DataFrame, share: float = 0.75, least_fall: float = 0.01) -> DataFrame:
    """Centre and scatter per ``lang`` and ``source`` from the closest ``share`` of its rows.

    Each concentration step ranks the rows by their distance under the last
    estimate and refits on the closest ones. A group is done when its own log
    determinant falls by less than ``least_fall``; the floors bound
    the determinant from below, so every group gets there. Rows are summed
    by distance bin, so a group of any size becomes a few hundred rows.
    """
    p = len(VECTOR)
    degrees_scale = share / _chi_square(_chi_square_quantile(share, p), p + 2)
    zero = {f"c{i}{j}": F.lit(0.0) for i in range(p) for j in range(i + 1)}
    start = rows.groupBy("lang", "source").agg(*[F.percentile_approx(f"x{i}", 0.5, 1000).alias(f"m{i}") for i in range(p)])
    groups = stored(_scatter(start.withColumns(zero), 1.0).withColumn("log_det", F.lit(float("inf"))), "groups")
    done = groups.limit(0)
    while not groups.isEmpty():
        near = _distance(rows, groups, "inner").withColumn("bin", F.floor(DISTANCE_BINS * F.log2(F.col("far") + 0.01)))
        sums = [F.sum(f"d{i}").alias(f"s{i}") for i in range(p)]
        sums += [F.sum(F.col(f"d{i}") * F.col(f"d{j}")).alias(f"q{i}{j}") for i in range(p) for j in range(i + 1)]
        binned = near.groupBy("lang", "source", "bin").agg(
            F.count(F.lit(1)).alias("n"), *[F.first(f"m{i}").alias(f"m{i}") for i in range(p)], *sums)
        group = Window.partitionBy("lang", "source")
        upto = group.orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
        names = ["n", *[f"s{i}" for i in range(p)], *[f"q{i}{j}" for i in range(p) for j in range(i + 1)]]
        closest = binned.select("lang", "source", "bin", *[f"m{i}" for i in range(p)], F.sum("n").over(group).alias("all"),
                                *[F.sum(n).over(upto).alias(n) for n in names]).where(F.col("n") >= share * F.col("all"))
        closest = closest.withColumn("_first", F.row_number().over(group.orderBy("bin"))).where("_first = 1")
        fitted = closest.select(
            "lang", "source", *[(F.col(f"m{i}") + F.col(f"s{i}") / F.col("n")).alias(f"m{i}") for i in range(p)],
            *[(F.col(f"q{i}{j}") / F.col("n") - F.col(f"s{i}") * F.col(f"s{j}") / F.col("n") / F.col("n")).alias(f"c{i}{j}")
              for i in range(p) for j in range(i + 1)])
        before = groups.select(F.col("lang").alias("_l"), F.col("source").alias("_s"), F.col("log_det").alias("_before"))
        fitted = _scatter(fitted, degrees_scale)
        fitted = fitted.join(before, fitted["lang"].eqNullSafe(before["_l"]) & fitted["source"].eqNullSafe(before["_s"]))
        fitted = stored(fitted.withColumn("_settled", F.col("_before") - F.col("log_det") < least_fall).drop("_l", "_s", "_before"), "groups")
        done = done.unionByName(fitted.where("_settled").drop("_settled"))
        groups = fitted.where("NOT _settled").drop("_settled")
    return done


def judge(docs: DataFrame, text_col: str = "text", tail: float = 1e-6) -> DataFrame:
    """Every row without its text, with its statistics, ``base_failed``, ``distance`` and ``kept``.

    ``base_failed``: fewer than ten words, or over a fifth of the words in
    repeated windows. Others are kept unless their distance is one that a
    share ``tail`` of normal rows would exceed. Null texts count as empty.
    Null languages and sources form groups of their own; ``lang`` and
    ``source`` may be missing altogether. Columns named like the added ones
    are replaced.
    """
    for name in ("lang", "source"):
        if name not in docs.columns:
            docs = docs.withColumn(name, F.lit(None).cast("string"))
    stats = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    docs = docs.drop(*stats, "base_failed", "distance", "kept")
    others = [c for c in docs.columns if c != text_col]
    rows = docs.select(*others, text_statistics(F.col(text_col)).alias("_s")).select(*others, *[f"_s.{s}" for s in stats])
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    rows = rows.withColumn("base_failed", failed)
    rows = stored(rows.withColumns({f"x{i}": x for i, x in enumerate(_vector())}), "statistics")
    groups = robust_groups(rows.where("NOT base_failed").select("lang", "source", *[f"x{i}" for i in range(len(VECTOR))]))
    limit = _chi_square_quantile(1 - tail, len(VECTOR))
    judged = _distance(rows, groups)
    kept = ~F.col("base_failed") & (F.col("far") <= limit)
    return judged.select(*others, *stats, "base_failed", F.sqrt("far").alias("distance"), F.coalesce(kept, F.lit(False)).alias("kept"))


def document_rules_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The statistics of every document and whether it is kept."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "lang", "source", "text")
    return judge(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                              "base_failed", "kept", "distance")
