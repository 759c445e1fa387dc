"""Mix sources to target weights with Pareto order sampling (Rosén, 1997), in pure Spark SQL.

A source whose target exceeds its word count is first upsampled with full copies of every document.
The remainder of the target is sampled without replacement: documents are ranked by random odds
divided by their inclusion odds, and a predetermined number is taken from the top. A fixed document
count does not give a fixed word count, so the sample is stratified by document size class.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterbook.llm.tasks import unused_column_name, store, temporary_tables

# Within a size class, the longest document has at most 1.41 times the words of the shortest.
_CLASSES_PER_DOUBLING = 2
# Ranks are integers, and the cutoff rank is found by radix select, _DIGIT_BITS bits per pass.
_RANK_BITS, _DIGIT_BITS = 60, 10
_STRATUM_KEYS = ("source", "size_class")


def word_count(text_col: str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(
        F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)
    ).cast("long")


def measure(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Add each document's ``size`` in words and a uniform ``draw`` hashed from its id and text.

    A null text has size 0, and a null id is hashed like any other value. Existing columns with
    these names are overwritten. Empty input produces empty output.
    """
    return docs.withColumns({"size": word_count(), "draw": _uniform_draw(seed)})


def _uniform_draw(seed: int) -> Column:
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12)
    return (bits + 0.5) / 2.0**52


def compute_source_targets(
    sizes: DataFrame, weights: Sequence[float], total_share: float, most_copies: int
) -> DataFrame:
    """Return the ``source_size`` and ``target`` word count of each ``source``.

    Weights are assigned round-robin to sources in code point order, nulls last, and divide a budget
    of ``total_share`` times the total word count. Each target is capped at ``most_copies`` times
    the source's size, and the excess is redistributed to the other sources by weight. The
    unpartitioned windows only process one row per source.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("weights must be positive")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight_index = (
        F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    ) % len(weights)
    weighted = sources.withColumns(
        {
            "weight": F.get(F.lit([float(weight) for weight in weights]), weight_index),
            "cap": F.col("source_size").cast("double") * most_copies,
        }
    )
    # Water-filling: each row's level is the words per unit weight if only earlier rows are capped.
    # No level is an overestimate, and the one for the true capped set is exact, so take the max.
    cap_ratio_window = Window.orderBy(
        F.col("cap") / F.col("weight"), F.asc_nulls_last("source")
    )
    running_window = cap_ratio_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = cap_ratio_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_words = F.sum("source_size").over(full_window) * float(total_share)
    remaining_words -= F.sum("cap").over(running_window) - F.col("cap")
    remaining_weight = (
        F.sum("weight").over(full_window)
        - F.sum("weight").over(running_window)
        + F.col("weight")
    )
    with_levels = weighted.withColumn("level", remaining_words / remaining_weight)
    target = F.least("cap", F.max("level").over(full_window) * F.col("weight"))
    return with_levels.select("source", "source_size", target.alias("target"))


def _sampling_weight(size: Column) -> Column:
    """Return a document's relative probability of an extra copy, downweighting short documents.

    The weight is an integer so that its sums do not depend on row order.
    """
    return F.ceil(F.sqrt(size))


def _size_class(size: Column) -> Column:
    return F.floor(_CLASSES_PER_DOUBLING * F.log2(size + 0.5)).cast("int")


def _sampling_rank(size: Column, draw: Column, scale: Column) -> Column:
    """Map random odds over inclusion odds to an integer rank; inclusion probability 1 ranks 0."""
    inclusion_prob = F.least(scale * _sampling_weight(size), F.lit(1.0))
    odds_numerator = draw * (1 - inclusion_prob)
    odds_denominator = (1 - draw) * inclusion_prob
    return F.floor(
        odds_numerator
        / (odds_numerator + odds_denominator)
        * (2.0**_RANK_BITS - 2**_DIGIT_BITS)
    )


def plan_mix(
    measured: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    total_share: float = 1.5,
    most_copies: int = 2,
) -> DataFrame:
    """Return each source's target, number of full copies (``whole``) and ``strata`` by size class.

    Each stratum has a ``sample_size``, chosen independently of the draws to bring the expected word
    count closest to the remaining target, and the corresponding cutoff ``last_rank``. Rows with the
    same id and text share a rank, so they are sampled together even if that exceeds the sample size.
    """
    size = F.col("size")
    bucketed = measured.select(
        "source", _size_class(size).alias("size_class"), "size", "draw"
    )
    with temporary_tables(measured.sparkSession) as materialize:
        class_stats = bucketed.groupBy(*_STRATUM_KEYS).agg(
            F.count_if(size > 0).alias("documents"),
            F.sum(size).alias("size"),
            F.sum(_sampling_weight(size)).alias("importance"),
            F.sum(_sampling_weight(size) * size).alias("moment"),
        )
        class_stats = materialize(class_stats)
        full_copies = F.coalesce(
            F.floor(F.try_divide("target", "source_size")), F.lit(0)
        )
        sources = compute_source_targets(class_stats, weights, total_share, most_copies)
        sources = materialize(sources.withColumn("whole", full_copies))
        strata = materialize(_compute_sample_sizes(class_stats, sources))
        map_entry = F.struct(
            "size_class", F.struct("sample_size", "scale", "last_rank")
        )
        cutoffs = _find_cutoff_ranks(
            bucketed.filter(size > 0), strata, materialize
        ).groupBy("source")
        cutoffs = cutoffs.agg(
            F.map_from_entries(F.collect_list(map_entry)).alias("strata")
        )
        return store(
            _join_plan(sources, cutoffs, "cut").select(*sources.columns, "cut.strata")
        )


def _compute_sample_sizes(class_stats: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute each stratum's ``sample_size`` and its weight-to-probability ``scale`` factor.

    A source's size classes are processed from longest to shortest, so that shorter documents
    compensate for the accumulated rounding error.
    """

    def allocate_stratum(acc: Column, stats: Column) -> Column:
        remaining_target = acc["left"]
        shorter_class_words = acc["size"] - stats["size"]

        def expected_words(count: Column) -> Column:
            expected = count * (stats["moment"] / stats["importance"])
            return F.when(count < stats["documents"], expected).otherwise(stats["size"])

        def score_candidate(count: Column) -> Column:
            count = F.least(F.greatest(count, F.lit(0)), stats["documents"])
            error = F.greatest(
                expected_words(count) - remaining_target,
                remaining_target - expected_words(count) - shorter_class_words,
                F.lit(0),
            )
            return F.struct(
                error.alias("miss"),
                F.abs(count - ideal_count).alias("off"),
                count.alias("n"),
            )

        ideal_count = remaining_target * stats["importance"] / acc["moment"]
        count = F.least(
            score_candidate(F.floor(ideal_count)), score_candidate(F.ceil(ideal_count))
        )["n"]
        stratum = F.struct(
            stats["size_class"].alias("size_class"),
            count.alias("sample_size"),
            (count / stats["importance"]).alias("scale"),
        )
        return F.struct(
            (remaining_target - expected_words(count)).alias("left"),
            shorter_class_words.alias("size"),
            (acc["moment"] - stats["moment"]).alias("moment"),
            F.array_append(acc["strata"], stratum).alias("strata"),
        )

    class_list = F.collect_list(
        F.struct("size_class", "documents", "size", "importance", "moment")
    )
    by_source = (
        class_stats.filter("documents > 0")
        .groupBy("source")
        .agg(
            F.sort_array(class_list, asc=False).alias("classes"),
            F.sum("moment").alias("moment"),
        )
    )
    empty_strata = F.array().cast(
        "array<struct<size_class: int, sample_size: long, scale: double>>"
    )
    initial_acc = F.struct(
        F.expr("plan.target - plan.whole * plan.source_size").alias("left"),
        F.col("plan.source_size").alias("size"),
        "moment",
        empty_strata.alias("strata"),
    )
    strata = F.aggregate("classes", initial_acc, allocate_stratum)["strata"]
    sample_sizes = _join_plan(by_source, sources, "plan").select(
        "source", F.inline(strata)
    )
    return sample_sizes.filter("sample_size > 0")


def _find_cutoff_ranks(
    bucketed: DataFrame, strata: DataFrame, materialize: Callable
) -> DataFrame:
    """Add each stratum's ``last_rank``, using radix select to avoid sorting its documents.

    Each pass builds a histogram of the next digit over the ranks that match the prefix found so
    far. A window partition therefore holds one row per digit value, regardless of stratum size.
    """
    stratum_cols, resolved = strata.columns, []
    rank = _sampling_rank(F.col("size"), F.col("draw"), F.col("plan.scale"))
    pending = strata.selectExpr("*", "sample_size AS wanted", "0L AS digits")
    for shift in range(_RANK_BITS - _DIGIT_BITS, -1, -_DIGIT_BITS):
        bins = (
            _join_plan(bucketed, pending, "plan", _STRATUM_KEYS)
            .select("plan.*", rank.alias("rank"))
            .filter(f"rank >> {shift + _DIGIT_BITS} = digits")
            .groupBy(*stratum_cols, "wanted", F.expr(f"rank >> {shift} AS digits"))
            .agg(
                *map(
                    F.expr,
                    ["count(*) AS count", "min(rank) AS first", "max(rank) AS last"],
                )
            )
        )
        running_count = F.sum("count").over(
            Window.partitionBy(*_STRATUM_KEYS).orderBy("digits")
        )
        bins = bins.withColumn(
            "wanted", F.col("wanted") - running_count + F.col("count")
        )
        cutoff_bins = materialize(bins.filter("wanted BETWEEN 1 AND count"))
        is_resolved = F.expr("wanted = count OR first = last")
        resolved.append(
            cutoff_bins.filter(is_resolved).select(
                *stratum_cols, F.col("last").alias("last_rank")
            )
        )
        pending = cutoff_bins.filter(~is_resolved).select(
            *stratum_cols, "wanted", "digits"
        )
        if pending.isEmpty():
            break
    return reduce(DataFrame.union, resolved)


def _join_plan(
    df: DataFrame,
    plans: DataFrame,
    struct_col: str,
    join_keys: Sequence[str] = ("source",),
) -> DataFrame:
    """Left join the matching plan row as a struct. Spark broadcasts ``plans`` if it is small."""
    plan_structs = plans.select(F.struct("*").alias(struct_col))
    return df.join(
        plan_structs,
        [F.col(key).eqNullSafe(F.col(struct_col)[key]) for key in join_keys],
        "left",
    )


def _copy_count(size: Column, draw: Column, plan: Column) -> Column:
    stratum = F.try_element_at(plan["strata"], _size_class(size))
    is_sampled = _sampling_rank(size, draw, stratum["scale"]) <= stratum["last_rank"]
    return (plan["whole"] + is_sampled.eqNullSafe(True).cast("int")).cast("int")


def allocate_copies(measured: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target``, ``copies`` and ``taken`` (words contributed) to each row.

    A null source is treated like any other. Documents with no words get only their source's full
    copies, and long documents are never split. Existing columns with these names are overwritten.
    Empty input produces empty output.
    """
    plan_col = unused_column_name(measured, "plan")
    copies = _copy_count(F.col("size"), F.col("draw"), F.col(plan_col))
    new_columns = {
        "source_size": F.col(plan_col)["source_size"],
        "target": F.col(plan_col)["target"],
        "copies": copies,
        "taken": copies * F.col("size"),
    }
    return _join_plan(measured, plan, plan_col).withColumns(new_columns).drop(plan_col)


def mix(docs: DataFrame, seed: int = 0, **plan_kwargs) -> DataFrame:
    """Return the mixed corpus, emitting each row unchanged once per copy. See ``plan_mix``.

    Nulls, long documents and duplicates are handled as in ``allocate_copies``. Other columns are
    preserved regardless of their names. Empty input produces empty output.
    """
    sizes = store(
        measure(docs.select("doc_id", "source", "text"), seed).drop("doc_id", "text")
    )
    plan_col = unused_column_name(docs, "plan")
    copy_col = unused_column_name(docs, "copy")
    with_plan = _join_plan(docs, plan_mix(sizes, **plan_kwargs), plan_col)
    # Wrap the word count in an array so Spark evaluates it once, however often it is referenced.
    copy_counts = F.transform(
        F.array(word_count()),
        lambda n: _copy_count(n, _uniform_draw(seed), F.col(plan_col)),
    )
    repeated = with_plan.withColumn(
        copy_col, F.explode(F.array_repeat(F.lit(0), copy_counts[0]))
    )
    return repeated.drop(plan_col, copy_col)
