"""Data profiling and cleaning operators.

Whole-table profiles are written as one aggregate each, so a profile costs one scan with
map-side partial aggregation. Anything that needs distinct whole rows first groups by all
columns, which merges exact copies map-side before the shuffle, and then aggregates the
grouped rows weighted by their copy count.
"""

from __future__ import annotations

import sys
from functools import reduce

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.functions.columns import id_columns, numeric_columns, text_columns

# The moment function of correlation_matrix runs in Python workers; ship its code with it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def drop_null_ids(df: DataFrame) -> DataFrame:
    """Drop rows with a NULL in any column whose lower-cased name contains '_id'."""
    ids = id_columns(df)
    return df.na.drop(how="any", subset=ids) if ids else df


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Remove exact duplicate rows (NULL equal to NULL)."""
    return df.dropDuplicates()


def row_copies(df: DataFrame, weight: str = "_copies") -> DataFrame:
    """Distinct whole rows with the number of copies of each."""
    return df.groupBy(*[F.col(_q(c)) for c in df.columns]).agg(F.count(F.lit(1)).alias(weight))


def blank_incomplete_rows(df: DataFrame) -> DataFrame:
    """Every row with a NULL in any column becomes a row of NULLs.

    Where such rows are only counted, grouping then merges them before the shuffle.
    """
    complete = reduce(lambda a, b: a & b, (F.col(_q(c)).isNotNull() for c in df.columns))
    return df.select(*[F.when(complete, F.col(_q(c))).alias(c) for c in df.columns])


def table_shape(df: DataFrame, table_name: str) -> DataFrame:
    """One row: table_name, row_count, column_count."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(table_name).alias("table_name"), "row_count", F.lit(len(df.columns)).cast("int").alias("column_count")
    )


def distinct_row_count(df: DataFrame, table_name: str) -> DataFrame:
    """One row: distinct whole rows (NULL equal to NULL) and the surplus copies."""
    copies = row_copies(df, "_n")
    return copies.agg(F.count(F.lit(1)).alias("distinct_rows"), F.sum("_n").alias("_total")).select(
        F.lit(table_name).alias("table_name"),
        "distinct_rows",
        (F.coalesce(F.col("_total"), F.lit(0)) - F.col("distinct_rows")).cast("bigint").alias("duplicate_rows"),
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: Spark type name, NULL count and non-NULL count."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(F.col(_q(c)).isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(*aggs)
    stack = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"n{i}").alias("null_count"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return (
        wide.select("_rows", F.explode(F.array(*stack)).alias("s"))
        .select(
            "s.column_name",
            "s.data_type",
            F.col("s.null_count").cast("bigint").alias("null_count"),
            (F.col("_rows") - F.col("s.null_count")).cast("bigint").alias("non_null_count"),
        )
    )


def column_cardinality(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Exact distinct non-NULL values per column."""
    cols = columns or df.columns
    wide = df.agg(*[F.count_distinct(F.col(_q(c))).alias(f"d{i}") for i, c in enumerate(cols)])
    stack = [F.struct(F.lit(c).alias("column_name"), F.col(f"d{i}").alias("distinct_values")) for i, c in enumerate(cols)]
    return wide.select(F.explode(F.array(*stack)).alias("s")).select(
        "s.column_name", F.col("s.distinct_values").cast("bigint").alias("distinct_values")
    )


def quality_report(df: DataFrame) -> DataFrame:
    """Per column: NULL count, with the table's total rows and surplus duplicate rows.

    One grouping by all columns, then one weighted aggregate: the grouped table gives the
    distinct row count, and each NULL count sums the copy counts of the rows where it holds.
    """
    copies = row_copies(df, "_n")
    aggs = [F.sum("_n").alias("_total"), F.count(F.lit(1)).alias("_distinct")]
    aggs += [F.sum(F.when(F.col(_q(c)).isNull(), F.col("_n")).otherwise(0)).alias(f"n{i}") for i, c in enumerate(df.columns)]
    wide = copies.agg(*aggs)
    stack = [F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_count")) for i, c in enumerate(df.columns)]
    total = F.coalesce(F.col("_total"), F.lit(0)).cast("bigint")
    return wide.select(
        F.explode(F.array(*stack)).alias("s"),
        total.alias("total_rows"),
        (total - F.col("_distinct")).cast("bigint").alias("duplicate_rows"),
    ).select(
        "s.column_name",
        F.coalesce(F.col("s.null_count"), F.lit(0)).cast("bigint").alias("null_count"),
        "total_rows",
        "duplicate_rows",
    )


def quality_summary(df: DataFrame) -> dict:
    """The quality report as a small dict: total rows, NULLs per column, duplicate rows."""
    rows = quality_report(df).collect()
    if not rows:
        return {"total_rows": 0, "null_counts": {}, "duplicate_rows": 0}
    return {
        "total_rows": rows[0]["total_rows"],
        "null_counts": {r["column_name"]: r["null_count"] for r in rows},
        "duplicate_rows": rows[0]["duplicate_rows"],
    }


_STAT_FIELDS = ["count", "mean", "stddev", "min", "q25", "q50", "q75", "max"]


def _describe(df: DataFrame, columns: list[str], quartiles) -> DataFrame:
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(_q(c)).cast("double")
        aggs += [
            F.count(x).alias(f"c{i}"),
            F.avg(x).alias(f"m{i}"),
            F.stddev_samp(x).alias(f"s{i}"),
            F.min(x).alias(f"lo{i}"),
            F.max(x).alias(f"hi{i}"),
            quartiles(x).alias(f"q{i}"),
        ]
    wide = df.agg(*aggs)
    stack = []
    for i, c in enumerate(columns):
        q = F.col(f"q{i}")
        stack.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"c{i}").cast("bigint").alias("count"),
                F.col(f"m{i}").alias("mean"),
                F.col(f"s{i}").alias("stddev"),
                F.col(f"lo{i}").alias("min"),
                q[0].cast("double").alias("q25"),
                q[1].cast("double").alias("q50"),
                q[2].cast("double").alias("q75"),
                F.col(f"hi{i}").alias("max"),
            )
        )
    return wide.select(F.explode(F.array(*stack)).alias("s")).select(
        "s.column_name", *[F.col(f"s.{f}").alias(f) for f in _STAT_FIELDS]
    )


def exact_quantiles(
    df: DataFrame, columns: list[str], probs: list[float], scratch_dir: str, partitions: int | None = None
) -> DataFrame:
    """Exact quantiles with linear interpolation (position p * (n - 1)), per column.

    Returns (column_name, p, value). Non-NULL values are reduced to distinct values with
    counts, range-partitioned by (column, value) into balanced, ordered partitions and stored
    once under ``scratch_dir``, so every later step sees the same partitioning. Ranks come
    from running counts within each partition plus the counts of all earlier partitions (a
    table of columns x partitions rows); the values at the two ranks around each position
    are then picked by a join on the column name with a rank-range condition. No task ever
    holds more than one partition of values.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    values = df.select(*[F.col(_q(c)).cast("double").alias(c) for c in columns]).unpivot(
        [], columns, "column_name", "x"
    )
    counts = values.where(F.col("x").isNotNull()).groupBy("column_name", "x").agg(F.count(F.lit(1)).alias("n"))
    ranged = counts.repartitionByRange(n_parts, "column_name", "x").select(
        "column_name", "x", "n", F.spark_partition_id().alias("_p")
    )
    ranged.write.mode("overwrite").parquet(scratch_dir)
    stored = spark.read.parquet(scratch_dir)
    per_part = stored.groupBy("column_name", "_p").agg(F.sum("n").alias("_pn"))
    by_col = Window.partitionBy("column_name")
    offsets = per_part.select(
        "column_name",
        "_p",
        F.coalesce(
            F.sum("_pn").over(by_col.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
        F.sum("_pn").over(by_col).alias("_total"),
    )
    within = Window.partitionBy("column_name", "_p").orderBy("x").rowsBetween(Window.unboundedPreceding, 0)
    ranked = stored.withColumn("_cum", F.sum("n").over(within)).join(
        F.broadcast(offsets), ["column_name", "_p"]
    )
    ranked = ranked.select(
        "column_name",
        "x",
        (F.col("_off") + F.col("_cum") - F.col("n")).alias("_first"),
        (F.col("_off") + F.col("_cum") - 1).alias("_last"),
    )
    totals = offsets.groupBy("column_name").agg(F.first("_total").alias("_total"))
    targets = totals.select(
        "column_name",
        F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p"),
        "_total",
    ).withColumn("_pos", F.col("p") * (F.col("_total") - 1))
    ends = targets.select(
        F.col("column_name").alias("_tc"),
        "p",
        "_pos",
        F.explode(F.array(F.floor("_pos").cast("bigint"), F.ceil("_pos").cast("bigint"))).alias("_k"),
    ).distinct()
    # At most two target ranks per column and quantile: an equi-join on the column with a
    # range condition, the small side broadcast.
    hit = ranked.join(
        F.broadcast(ends),
        (F.col("column_name") == F.col("_tc")) & (F.col("_k") >= F.col("_first")) & (F.col("_k") <= F.col("_last")),
    ).select("column_name", "p", "_pos", "_k", "x")
    lo = F.min_by("x", "_k")
    hi = F.max_by("x", "_k")
    frac = F.col("_pos") - F.floor("_pos")
    return (
        hit.groupBy("column_name", "p", "_pos")
        .agg(lo.alias("_lo"), hi.alias("_hi"))
        .select("column_name", "p", (F.col("_lo") + frac * (F.col("_hi") - F.col("_lo"))).alias("value"))
    )


def describe_numeric(df: DataFrame, columns: list[str] | None = None, scratch_dir: str | None = None) -> DataFrame:
    """Count, mean, sample deviation, min, max and exact, linearly interpolated quartiles.

    Moments come from one aggregate; quartiles from :func:`exact_quantiles`, which keeps
    the values distributed (``scratch_dir`` holds its ordered value table; by default a
    fresh folder under the checkpoint location).
    """
    from keelson.session import fresh_path

    cols = columns or numeric_columns(df)
    spark = df.sparkSession
    moments = _describe(df, cols, lambda x: F.array(F.lit(None), F.lit(None), F.lit(None)))
    q = exact_quantiles(df, cols, [0.25, 0.5, 0.75], scratch_dir or fresh_path(spark, "quantiles"))
    wide = q.groupBy("column_name").agg(
        *[F.first(F.when(F.col("p") == p, F.col("value")), ignorenulls=True).alias(n) for p, n in
          [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]]
    )
    return moments.drop("q25", "q50", "q75").join(F.broadcast(wide), "column_name", "left").select(
        "column_name", *_STAT_FIELDS
    )


def describe_numeric_approx(df: DataFrame, columns: list[str] | None = None, accuracy: int = 10000) -> DataFrame:
    """As :func:`describe_numeric`, with quartiles from a fixed-size quantile sketch.

    Each quartile is a value of the column whose rank is within count/accuracy of the exact
    rank; other statistics are exact.
    """
    cols = columns or numeric_columns(df)
    return _describe(
        df, cols, lambda x: F.percentile_approx(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), accuracy)
    )


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows per (column, non-NULL value), values compared as exact strings."""
    cast = df.select(*[F.col(_q(c)).cast("string").alias(c) for c in columns])
    long = cast.unpivot([], columns, "column_name", "value")
    return long.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def histogram(df: DataFrame, columns: list[str], bins: int = 30) -> DataFrame:
    """Equal-width bins from min to max per column; the maximum falls in the last bin.

    A constant column is widened by 0.5 each way. Empty bins are returned with count 0.
    The per-column bounds form one small row (one entry per column), which is broadcast
    to the scan; counts are aggregated map-side.
    """
    bounds_aggs = []
    for i, c in enumerate(columns):
        x = F.col(_q(c)).cast("double")
        bounds_aggs += [F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    raw = df.agg(*bounds_aggs)
    stack = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"lo{i}").alias("lo"), F.col(f"hi{i}").alias("hi"))
        for i, c in enumerate(columns)
    ]
    bounds = (
        raw.select(F.explode(F.array(*stack)).alias("s"))
        .select("s.column_name", "s.lo", "s.hi")
        .where(F.col("lo").isNotNull())
        .select(
            "column_name",
            F.when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
            F.when(F.col("lo") == F.col("hi"), F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"),
        )
        .withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(bins))
    )
    values = df.select(*[F.col(_q(c)).cast("double").alias(c) for c in columns]).unpivot(
        [], columns, "column_name", "x"
    )
    values = values.where(F.col("x").isNotNull())
    binned = values.join(F.broadcast(bounds), "column_name").select(
        "column_name",
        F.least(
            F.greatest(F.floor((F.col("x") - F.col("lo")) / F.col("w")).cast("int") + 1, F.lit(1)), F.lit(bins)
        ).alias("bin"),
    )
    counts = binned.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = bounds.select(
        "column_name", "lo", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")
    ).select(
        "column_name",
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("lower"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("upper"),
    )
    return grid.join(counts, ["column_name", "bin"], "left").select(
        "column_name", F.col("bin").cast("int"), "lower", "upper", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")
    )


def _moment_batches(columns: list[str], shift: list[float]):
    """Per Arrow batch, pairwise-complete moment matrices of shifted values."""
    import numpy as np
    import pandas as pd

    p = len(columns)
    c = np.asarray(shift, dtype="float64")

    def fn(batches):
        n_ab = np.zeros((p, p))
        s_ab = np.zeros((p, p))
        q_ab = np.zeros((p, p))
        x_ab = np.zeros((p, p))
        for pdf in batches:
            x = pdf[columns].to_numpy(dtype="float64", na_value=np.nan)
            m = (~np.isnan(x)).astype("float64")
            xc = np.where(m > 0, x - c, 0.0)
            n_ab += m.T @ m
            s_ab += xc.T @ m
            q_ab += (xc * xc).T @ m
            x_ab += xc.T @ xc
        flat = np.concatenate([n_ab.ravel(), s_ab.ravel(), q_ab.ravel(), x_ab.ravel()])
        yield pd.DataFrame({"k": np.arange(flat.size, dtype="int64"), "v": flat})

    return fn


def correlation_matrix(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Pearson r of every column pair (in table order) over rows where both are present.

    NULL for fewer than two such rows or zero variance on either side. One cheap aggregate
    finds a shift per column (its minimum, so a constant stays exactly constant); then each
    task folds its Arrow batches into four p x p moment matrices with numpy (pairwise
    counts, sums, sums of squares and cross products, all restricted to rows where both
    columns are present) and the matrices are summed by a tiny grouped aggregate. Work is
    one scan and the shuffled data is O(p^2) per task, however many rows there are.
    """
    cols = columns or numeric_columns(df)
    spark = df.sparkSession
    if len(cols) < 2:
        return spark.createDataFrame([], "col_a string, col_b string, r double")
    p = len(cols)
    values = df.select(*[F.col(_q(c)).cast("double").alias(f"c{i}") for i, c in enumerate(cols)])
    names = [f"c{i}" for i in range(p)]
    lows = values.agg(*[F.min(n).alias(n) for n in names]).first()
    shift = [float(lows[n]) if lows[n] is not None else 0.0 for n in names]
    parts = values.mapInPandas(_moment_batches(names, shift), "k long, v double")
    totals = parts.groupBy("k").agg(F.sum("v").alias("v"))
    size = p * p
    rows = []
    for i, a in enumerate(cols):
        for j in range(i + 1, p):
            rows.append((a, cols[j], i * p + j, j * p + i))
    pairs = spark.createDataFrame(rows, "col_a string, col_b string, ij int, ji int")
    # Look up the four matrices for each pair with small joins on the flat index; both sides
    # have at most 4 p^2 rows.
    t = totals.select(F.col("k").cast("int").alias("k"), "v")

    def pick(offset: int, idx: str, name: str) -> DataFrame:
        return t.select((F.col("k") - offset).alias(idx), F.col("v").alias(name)).where(
            (F.col(idx) >= 0) & (F.col(idx) < size)
        )

    out = pairs
    for offset, idx, name in [
        (0, "ij", "n"),
        (size, "ij", "sa"),
        (size, "ji", "sb"),
        (2 * size, "ij", "qa"),
        (2 * size, "ji", "qb"),
        (3 * size, "ij", "pab"),
    ]:
        out = out.join(F.broadcast(pick(offset, idx, name)), idx, "left")
    n = F.col("n")
    sxx = F.col("qa") - F.col("sa") * F.col("sa") / n
    syy = F.col("qb") - F.col("sb") * F.col("sb") / n
    sxy = F.col("pab") - F.col("sa") * F.col("sb") / n
    tiny = F.lit(1e-12)
    ok = (n >= 2) & (sxx > tiny * F.col("qa")) & (syy > tiny * F.col("qb"))
    r = F.when(ok, F.least(F.greatest(sxy / F.sqrt(sxx * syy), F.lit(-1.0)), F.lit(1.0)))
    return out.select("col_a", "col_b", r.cast("double").alias("r"))


def select_by_type(df: DataFrame, kind: str = "numeric") -> DataFrame:
    """Keep the numeric columns (integers, floats, decimals) or the text columns."""
    if kind == "numeric":
        cols = numeric_columns(df)
    elif kind == "text":
        cols = text_columns(df)
    else:
        raise ValueError(f"kind must be 'numeric' or 'text', not {kind!r}")
    return df.select(*[F.col(_q(c)) for c in cols])


def preview_rows(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows by ``key``, then the other columns, ascending with NULLs first."""
    order = [F.col(_q(key)).asc_nulls_first()] + [F.col(_q(c)).asc_nulls_first() for c in df.columns if c != key]
    return df.orderBy(*order).limit(n)


def features_and_label(df: DataFrame, label: str, drop: list[str], label_name: str = "label") -> DataFrame:
    """Features without the listed id and date columns, and the label column renamed."""
    keep = [c for c in df.columns if c not in set(drop) and c != label]
    return df.select(*[F.col(_q(c)) for c in keep], F.col(_q(label)).alias(label_name))


def expand_counts(df: DataFrame, count_col: str, chunk: int = 100_000) -> DataFrame:
    """Repeat each row ``count_col`` times (the column is dropped).

    Counts up to ``chunk`` are expanded where they are; larger counts are first cut into
    chunks that are spread across tasks, so a row standing for very many copies never
    becomes one task's work or one huge array.
    """
    n = F.col(count_col)
    small = df.where(n <= chunk).select("*", F.explode(F.array_repeat(F.lit(0), n.cast("int"))).alias("_r"))
    big = df.where(n > chunk)
    chunks = big.select(
        "*", F.explode(F.sequence(F.lit(0), F.ceil(n / F.lit(chunk)).cast("bigint") - 1)).alias("_chunk")
    ).withColumn("_size", F.least(F.lit(chunk), n - F.col("_chunk") * chunk).cast("int"))
    spread = chunks.repartition("_chunk", *[F.col(_q(c)) for c in df.columns]).select("*", F.explode(F.array_repeat(F.lit(0), F.col("_size"))).alias("_r"))
    cols = [c for c in df.columns if c != count_col]
    return small.select(*[F.col(_q(c)) for c in cols]).unionByName(spread.select(*[F.col(_q(c)) for c in cols]))


def stratified_split(
    df: DataFrame, label: str = "label", test_fraction: float = 0.2, seed: int = 42, buckets: int = 16384
) -> DataFrame:
    """Add ``split``: per label value with n rows, exactly round(test_fraction * n) are 'test'.

    Rows are ordered by a seeded hash of the whole row (then by the row itself), so the
    result depends only on the seed and the input. Exact copies are counted first (they
    are indistinguishable), so a row repeated very many times is one distinct row with a
    count, never a hot group. Distinct rows are ranked within (label, hash bucket) and
    shifted by the copies of earlier buckets, from a table of at most labels x ``buckets``
    rows; each distinct row learns how many of its copies fall before the label's cut,
    and the counts are expanded back into rows. Rows with a NULL label are left out.
    """
    from pyspark.sql import Window

    cols = df.columns
    copies = row_copies(df.where(F.col(_q(label)).isNotNull()), "_n")
    h = F.xxhash64(F.lit(seed), *[F.col(_q(c)) for c in cols])
    ranked_in = copies.withColumn("_h", h).withColumn("_b", F.pmod(F.col("_h"), F.lit(buckets)))
    per_bucket = ranked_in.groupBy(label, "_b").agg(F.sum("_n").alias("_bn"))
    wl = Window.partitionBy(label)
    offsets = per_bucket.select(
        label,
        "_b",
        F.coalesce(F.sum("_bn").over(wl.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(
            "_off"
        ),
        F.sum("_bn").over(wl).alias("_total"),
    )
    order = [F.col("_h")] + [F.col(_q(c)).asc_nulls_first() for c in cols]
    wb = Window.partitionBy(label, "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    within = ranked_in.withColumn("_before", F.coalesce(F.sum("_n").over(wb), F.lit(0)))
    # The offsets table has one row per (label value, bucket); adaptive execution broadcasts
    # it when it is small at run time.
    placed = within.join(offsets, [label, "_b"])
    n_test = F.floor(F.col("_total") * F.lit(test_fraction) + F.lit(0.5))
    start = F.col("_off") + F.col("_before")
    tests = F.least(F.greatest(n_test - start, F.lit(0)), F.col("_n"))
    parts = placed.select(
        *[F.col(_q(c)) for c in cols],
        F.explode(
            F.array(
                F.struct(F.lit("test").alias("split"), tests.alias("k")),
                F.struct(F.lit("train").alias("split"), (F.col("_n") - tests).alias("k")),
            )
        ).alias("_part"),
    ).select(*[F.col(_q(c)) for c in cols], F.col("_part.split").alias("split"), F.col("_part.k").alias("_k"))
    return expand_counts(parts.where(F.col("_k") > 0), "_k")
