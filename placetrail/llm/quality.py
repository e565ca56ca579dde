"""Quality rules: text statistics, fixed limits, and robust outliers per language and source.

Each text gives counts of words, symbols, repeated lines and repeated passages. Texts past
the fixed limits fail. For the others, the statistics of each language and source are
described by a minimum-covariance-determinant estimate (centre and covariance of the most
concentrated three quarters), and texts far from their group's centre are rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placetrail.llm.tables import SPACE_CLASS, small_side
from placetrail.session import keep

LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
WINDOW = 5

# The vector: transformed statistics, each with the count that it is a share or mean of. Over n
# such units it spreads by about 1 / (2 * sqrt(n)) by chance, which is allowed for in every text.
# Repeated words come in whole windows, so a window is their unit.
FEATURES = {
    "ln(word_chars / n_words)": "n_words",
    "sqrt(n_symbols / word_chars)": "word_chars",
    "sqrt(n_dup_lines / n_lines)": "n_lines",
    "sqrt(n_repeat_words / n_words)": f"n_words / {WINDOW}",
}
DIM = len(FEATURES)
CORE = 0.75
# For four dimensions: covariance of the core to that of the whole, and the 0.9999 quantile of chi-square.
CORE_SPREAD = 1.485
FARTHEST = 23.5
ROUNDS = 6
# Groups with fewer texts are described together with the language's other small groups, and
# those with the other languages' when they are still too few.
LEAST_GROUP = 50
# Distances are counted in bins of this many to a factor e.
BINS = 16
# Between the quartiles of a normal distribution, in standard deviations.
NORMAL_QUARTILES = 1.349
# A group's spread is known no finer than the characters of its texts tell.
LEAST_SPREAD = "1 / (4 * word_chars)"
COVARIANCE = [f"c{i}{j}" for i in range(DIM) for j in range(i + 1)]


def text_statistics() -> dict[str, Column]:
    """Columns of counts over a whole text in ``text`` (null: empty)."""
    text = "coalesce(cast(text as string), '')"
    words = f"array_remove(split({text}, r'{SPACE_CLASS}'), '')"
    windows = ", ".join(f"w[i + {k}]" for k in range(WINDOW))
    # Words within windows that occur twice: equal hashes stand side by side once sorted; their
    # places in order then add what each window covers beyond the one before.
    repeated = f"""
        transform(array({words}), w -> if(size(w) < {WINDOW + 1}, 0,
          transform(array(transform(sequence(0, size(w) - {WINDOW}), i -> xxhash64({windows}))), h ->
            if(size(array_distinct(h)) = size(h), 0,
              transform(array(array_sort(transform(h, (x, i) -> named_struct('h', x, 'i', i)))), s ->
                aggregate(
                  array_sort(transform(filter(s, (x, k) -> (k > 0 and get(s, k - 1).h = x.h) or get(s, k + 1).h <=> x.h), x -> x.i)),
                  named_struct('n', 0, 'last', -{WINDOW}),
                  (a, i) -> named_struct('n', a.n + least({WINDOW}, i - a.last), 'last', i),
                  a -> a.n))[0]))[0]))[0]"""
    lines = f"filter(split({text}, '\\n'), l -> l rlike r'[^\\x20\\x09-\\x0D]')"
    return {
        "n_words": F.expr(f"cast(size({words}) as bigint)"),
        "word_chars": F.expr(f"cast(length(regexp_replace({text}, r'{SPACE_CLASS}', '')) as bigint)"),
        "n_symbols": F.expr(f"cast(length({text}) - length(regexp_replace({text}, '[#*$%&|<>]+', '')) as bigint)"),
        "lines": F.expr(f"transform(array({lines}), l -> named_struct('n', size(l), 'distinct', size(array_distinct(l))))[0]"),
        "n_repeat_words": F.expr(f"cast({repeated} as bigint)"),
    }


def judge_quality(docs: DataFrame) -> DataFrame:
    """Counts and verdict of every document.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (fewer than 10 words, or over 20 % of them in repeated
    passages), ``distance`` (squared, to the group's centre; null where base_failed) and
    ``kept``. Null and empty texts have no words and fail. Null languages and sources form groups
    of their own. One row per input row; repeated rows are judged alike, other columns ignored.
    """
    columns = text_statistics()
    stats = docs.select("doc_id", F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang"),
                        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"),
                        *[c.alias(n) for n, c in columns.items()])
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    stats = keep(stats.withColumns({"n_lines": F.col("lines.n"), "base_failed": failed,
                                    "n_dup_lines": (F.col("lines.n") - F.col("lines.distinct")).cast("bigint")}).drop("lines"))
    vector = {f"x{i}": F.when(~F.col("base_failed"), F.expr(f)) for i, f in enumerate(FEATURES)}
    vector |= {f"v{i}": F.when(~F.col("base_failed"), F.expr(f"1 / (4 * {n})")) for i, n in enumerate(FEATURES.values())}
    rows = _grouped(stats.withColumns(vector))
    far = _distance(rows.join(_estimates(rows), ["lang", "pool"], "left"))
    return far.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance",
        (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= FARTHEST)).alias("kept"))


def _grouped(rows: DataFrame) -> DataFrame:
    """Add ``pool``: the source, "*" for a language's small sources together, or "**" for what is
    still small, over all languages."""
    sizes = keep(rows.where("not base_failed").groupBy("lang", "source").count())
    large = small_side(sizes.where(F.col("count") >= LEAST_GROUP).select("lang", "source", F.lit(True).alias("large")), 32, ("lang", "source"))
    rest = sizes.where(F.col("count") < LEAST_GROUP).groupBy("lang").agg(F.sum("count").alias("n")).where(F.col("n") >= LEAST_GROUP)
    rest = small_side(rest.select("lang", F.lit(True).alias("enough")), 32, ("lang",))
    pool = F.when(F.col("large"), F.concat(F.lit("="), "source")).when(F.col("enough"), "*").otherwise("**")
    return rows.join(large, ["lang", "source"], "left").join(rest, "lang", "left").withColumn("pool", pool) \
        .withColumn("lang", F.when(F.col("pool") == "**", "").otherwise(F.col("lang")))


def _estimates(rows: DataFrame) -> DataFrame:
    """Centre ``m0``.. and lower half ``c00``.. of the covariance for each group.

    Starts from medians and quartiles and repeats concentration steps: the nearest three quarters
    of a group (whole bins of distance, so ties stay together) give the next centre and covariance.
    """
    good = rows.where("not base_failed")
    quartiles = [F.percentile_approx(f"x{i}", [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i in range(DIM)]
    spread = [F.pow((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / NORMAL_QUARTILES, 2) + F.col("least") if i == j else F.lit(0.0)
              for i in range(DIM) for j in range(i + 1)]
    fit = keep(good.groupBy("lang", "pool").agg(F.avg(F.expr(LEAST_SPREAD)).alias("least"), *quartiles).select(
        "lang", "pool", *[F.col(f"q{i}")[1].alias(f"m{i}") for i in range(DIM)], *[c.alias(n) for c, n in zip(spread, COVARIANCE)]))
    for _ in range(ROUNDS):
        near = _distance(good.join(small_side(fit, 160, ("lang", "pool")), ["lang", "pool"]))
        sums = [F.sum(f"x{i}").alias(f"s{i}") for i in range(DIM)] + \
               [F.sum(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"p{i}{j}") for i in range(DIM) for j in range(i + 1)]
        bins = near.groupBy("lang", "pool", F.floor(F.log(F.col("distance") + 1e-9) * BINS).alias("bin")) \
            .agg(F.count("*").alias("n"), F.sum(F.expr(LEAST_SPREAD)).alias("least"), *sums)
        group = Window.partitionBy("lang", "pool")
        before = F.sum("n").over(group.orderBy("bin")) - F.col("n")
        core = bins.withColumns({"before": before, "all": F.sum("n").over(group)}).where(F.col("before") < CORE * F.col("all"))
        fit = keep(_moments(core.groupBy("lang", "pool").agg(
            *[F.sum(c).alias(c) for c in core.columns if c not in ("lang", "pool", "bin", "before", "all")])))
    return small_side(fit, 160, ("lang", "pool"))


def _moments(sums: DataFrame) -> DataFrame:
    """Means and covariance, widened for the number of texts: from few, it comes out too narrow."""
    few = F.col("n") / F.greatest(F.col("n") - DIM - 1, F.lit(0.1))
    means = {i: F.col(f"s{i}") / F.col("n") for i in range(DIM)}
    products = {f"c{i}{j}": F.col(f"p{i}{j}") / F.col("n") - means[i] * means[j] for i in range(DIM) for j in range(i + 1)}
    return sums.select("lang", "pool", *[m.alias(f"m{i}") for i, m in means.items()], *[
        (CORE_SPREAD * few * (F.greatest(c, F.lit(0.0)) if n[1] == n[2] else c)
         + (F.col("least") / F.col("n") if n[1] == n[2] else 0.0)).alias(n) for n, c in products.items()])


def _distance(rows: DataFrame) -> DataFrame:
    """Add the squared Mahalanobis ``distance``, with the text's own chance spread ``v0``.. added
    to the group's covariance: by Cholesky root and forward substitution."""
    for i in range(DIM):
        for j in range(i + 1):
            value = F.col(f"c{i}{j}")
            for k in range(j):
                value = value - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            # The group's part can't be negative but for rounding, so the text's own spread is left at least.
            rows = rows.withColumn(f"l{i}{j}", F.sqrt(F.greatest(value, F.lit(0.0)) + F.col(f"v{i}")) if i == j else value / F.col(f"l{j}{j}"))
        rest = F.col(f"x{i}") - F.col(f"m{i}")
        for j in range(i):
            rest = rest - F.col(f"l{i}{j}") * F.col(f"z{j}")
        rows = rows.withColumn(f"z{i}", rest / F.col(f"l{i}{i}"))
    return rows.withColumn("distance", sum((F.col(f"z{i}") * F.col(f"z{i}") for i in range(1, DIM)), F.col("z0") * F.col("z0")))
