"""Table operators built from Spark's relational primitives.

Each takes a DataFrame first, so they chain with ``df.transform(op, ...)``.  None collects data to
the driver: totals travel as scalar subqueries (one number), small lookup tables are joined and the
planner broadcasts them only when their measured size is under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpuslog.session import materialize


def spread(df: DataFrame) -> DataFrame:
    """Spread a batch input that arrives in fewer partitions than the session has task slots.

    A single large Parquet row group or an unsplittable file is scanned by one task; before
    CPU-heavy per-row work (regular expressions, XML parsing, text folds) the rows are dealt out
    round-robin over all slots.  Inputs that already have enough partitions - any table of cluster
    size - are returned unchanged, so this never adds a shuffle at scale.  Streams pass through.
    """
    if df.isStreaming:
        return df
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= slots:
        return df
    return df.repartition(slots)


def count_by(df: DataFrame, *keys: str, name: str = "count") -> DataFrame:
    """Rows per single or composite key; null is a group of its own (partial + final aggregate)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def row_count(df: DataFrame, name: str = "rows") -> DataFrame:
    """Total rows as a one-row table."""
    return df.agg(F.count(F.lit(1)).alias(name))


def total_of(df: DataFrame, col: str) -> Column:
    """Sum of a column as a scalar subquery, evaluated once before the main query."""
    return df.agg(F.sum(col)).scalar()


def share_of_total(counts: DataFrame, col: str, name: str = "share", stored: bool = False) -> DataFrame:
    """Each value of ``col`` divided by the sum of the column, as a double.

    The sum is computed once (a distributed aggregate returning one number) and applied as a
    literal, so no single partition ever sees all rows.  The input is read twice (for the sum and
    for the rows), so it is first stored as a checkpoint unless ``stored`` says it already is.
    """
    if not stored:
        counts = materialize(counts)
    total = total_of(counts, col)
    return counts.withColumn(name, F.try_divide(F.col(col).cast("double"), total.cast("double")))


def with_position(df: DataFrame, measure: str, key: str, name: str = "position", descending: bool = True) -> DataFrame:
    """Number rows 0..n-1 by ``measure`` (descending by default), ties by ``key`` ascending.

    Range partitioning on both columns keeps tasks even although most rows may share one value of
    the measure (most words of a corpus occur once).
    """
    measured = F.col(measure).desc_nulls_last() if descending else F.col(measure).asc_nulls_first()
    return sorted_positions(df, [measured, F.col(key).asc_nulls_first()], name)


def sorted_positions(df: DataFrame, order_by: list[Column], name: str = "ord") -> DataFrame:
    """Number rows 0..n-1 in a total order over any columns (a full sort with its ordinals).

    Spark range-partitions the rows on ``order_by`` (boundaries sampled from the data, so the
    partitions stay balanced) and sorts each partition.  The sorted partitions are written once as
    a reliable checkpoint in the shared checkpoint folder: the per-partition row counts and the
    rows themselves then come from the same stored partitions, and a lost executor re-reads them
    instead of recomputing a different sample.  A row's ordinal is the number of rows in earlier
    partitions plus its index in its own partition.
    """
    from corpuslog.session import checkpoint_dir

    checkpoint_dir(df.sparkSession)
    ranged = (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        F.col("_pid").alias("_opid"),
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_off"),
    )
    local_index = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (
        ranged.join(offsets, F.col("_pid") == F.col("_opid"))
        .withColumn(name, (F.col("_off") + local_index).cast("long"))
        .drop("_pid", "_mid", "_opid", "_off")
    )


def rank_within(df: DataFrame, group: list[str], value: str, name: str = "rank") -> DataFrame:
    """Rank rows within each group by descending ``value``: 1 + rows of the group with a greater value.

    Tied rows share a rank (SQL ``rank``).  A window per group would put a hot group into one task,
    so instead:

    1. rows collapse to one row per (group, value) with its count, so a repeated value costs one row;
    2. those rows are range-partitioned on (group, value descending) - Spark samples the boundaries,
       so even one huge group is cut into balanced chunks - and stored once, which fixes the chunks;
    3. each chunk's offset is the count of its group's rows in earlier chunks (a window over the
       small table of chunk totals), and a running count within the chunk adds the rest;
    4. the ranks join back to the rows on (group, value); a value shared by many rows is a skewed
       join key that adaptive execution splits.

    Rows whose value is null get a null rank.
    """
    keys = [F.col(f"`{g}`") for g in group]
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value)).agg(F.count(F.lit(1)).alias("_c"))
    ranged = materialize(
        counts.repartitionByRange(*keys, F.col(value).desc()).withColumn("_pid", F.spark_partition_id())
    )
    chunk = ranged.groupBy(*keys, "_pid").agg(F.sum("_c").alias("_t"))
    offsets = chunk.select(
        *[F.col(f"`{g}`").alias(f"_o{i}") for i, g in enumerate(group)],
        F.col("_pid").alias("_opid"),
        F.coalesce(
            F.sum("_t").over(Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_off"),
    )
    before = F.coalesce(
        F.sum("_c").over(
            Window.partitionBy(*keys, F.col("_pid")).orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.lit(0),
    )
    local = ranged.withColumn("_before", before)
    on_chunk = F.col("_pid") == F.col("_opid")
    for i, g in enumerate(group):
        on_chunk = on_chunk & F.col(f"`{g}`").eqNullSafe(F.col(f"_o{i}"))
    ranks = local.join(offsets, on_chunk).select(
        *[F.col(f"`{g}`").alias(f"_g{i}") for i, g in enumerate(group)],
        F.col(value).alias("_v"),
        (F.lit(1) + F.col("_off") + F.col("_before")).cast("int").alias(name),
    )
    cond = F.col(value).eqNullSafe(F.col("_v"))
    for i, g in enumerate(group):
        cond = cond & F.col(f"`{g}`").eqNullSafe(F.col(f"_g{i}"))
    return df.join(ranks, cond, "left").drop("_v", *[f"_g{i}" for i in range(len(group))])


def top_k(df: DataFrame, order_by: list[Column], k: int | None) -> DataFrame:
    """The first ``k`` rows by ``order_by`` (all rows if ``k`` is None).

    Sort and limit stay adjacent so Spark plans a ``TakeOrderedAndProject``: every task keeps only
    its own best k rows and just those meet in the final merge.
    """
    ordered = df.orderBy(*order_by)
    return ordered if k is None else ordered.limit(k)


def ranked(df: DataFrame, order_by: list[Column], k: int, name: str = "rank") -> DataFrame:
    """Top ``k`` rows numbered 1..k in order.

    The window sees only the k rows that survive the top-k, so it is a small single-task step.
    """
    top = df.orderBy(*order_by).limit(k)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order_by)).cast("int"))


def extreme_rows(df: DataFrame, measure: Column, label: str = "label", skip_nulls: bool = True) -> DataFrame:
    """The whole row with the lowest and the whole row with the highest non-null ``measure``.

    One aggregation pass: ``min_by``/``max_by`` keep, per task, the row holding the smallest and
    the largest measure seen so far, and the partial results merge in the shuffle.  Rows whose
    measure is null are skipped; with no such row the result is empty.  Which of tied rows is
    returned is not fixed.  With ``skip_nulls=False`` a row without a measure counts as the
    lowest, as an ascending sort with nulls first would report it.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    valued = df.where(measure.isNotNull())
    both = valued.agg(F.min_by(row, measure).alias("lowest"), F.max_by(row, measure).alias("highest"))
    if not skip_nulls:
        null_row = df.agg(F.max_by(row, measure.isNull()).alias("_n"), F.max(measure.isNull()).alias("_has"))
        both = both.crossJoin(null_row).select(
            F.when(F.col("_has"), F.col("_n")).otherwise(F.col("lowest")).alias("lowest"), "highest"
        )
    stacked = both.select(
        F.explode(
            F.array(
                F.struct(F.lit("lowest").alias("_label"), F.col("lowest").alias("_row")),
                F.struct(F.lit("highest").alias("_label"), F.col("highest").alias("_row")),
            )
        ).alias("_e")
    ).where(F.col("_e._row").isNotNull())
    return stacked.select(F.col("_e._label").alias(label), *[F.col(f"_e._row.`{c}`") for c in df.columns])


def partition_profile(df: DataFrame) -> DataFrame:
    """Rows per non-empty partition of ``df`` as it is laid out: partition and rows."""
    return (
        df.select(F.spark_partition_id().alias("partition"))
        .groupBy("partition")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def union_all(*dfs: DataFrame) -> DataFrame:
    """Append tables by column position, keeping duplicates."""
    out = dfs[0]
    for other in dfs[1:]:
        out = out.union(other)
    return out


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast columns in place; text that does not hold a value of the type becomes null.

    Text cast to a floating-point or decimal type must be a plain decimal ('.' as the point,
    optional sign and exponent, surrounding spaces allowed); other casts use ``try_cast``.
    """
    from corpuslog.functions.numbers import decimal_value

    numeric = ("double", "float", "decimal")
    out = []
    for name, field in zip(df.columns, df.schema.fields):
        col = F.col(f"`{name}`")
        target = types.get(name)
        if target is None:
            out.append(col)
        elif field.dataType.simpleString() == "string" and target.startswith(numeric):
            out.append(decimal_value(col).cast(target).alias(name))
        else:
            out.append(col.try_cast(target).alias(name))
    return df.select(*out)


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Remove columns; names that do not exist are ignored."""
    return df.drop(*names)


def filter_equals(df: DataFrame, col: str, value: str) -> DataFrame:
    """Keep rows whose column equals ``value`` exactly (compared as text, nulls dropped)."""
    return df.where(F.col(col) == F.lit(value))


def exclude_values(df: DataFrame, col: Column, values: DataFrame, value_col: str) -> DataFrame:
    """Drop rows whose ``col`` equals any value of a lookup table; null ``col`` rows drop too.

    An anti join: the planner broadcasts the lookup table when it is small and falls back to a
    shuffled join otherwise.
    """
    keyed = df.withColumn("_probe", col)
    lookup = values.select(F.col(value_col).alias("_value")).distinct()
    return (
        keyed.where(F.col("_probe").isNotNull())
        .join(lookup, F.col("_probe") == F.col("_value"), "left_anti")
        .drop("_probe")
    )
