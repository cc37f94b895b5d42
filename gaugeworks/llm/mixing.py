"""Mix sources to target weights by hash-threshold sampling, using only DataFrame functions.

If a source's target is 2.4 times its size, every document is included twice, and those whose hash
is below a threshold a third time. The threshold comes from word-count histograms by hash bucket, so
documents are never sorted, and a larger budget always yields a superset of a smaller one's mix.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeworks.llm.frames import pack_row, unpack_row, text_or_empty
from gaugeworks.operators.joins import (
    broadcast_if_small,
    join_null_safe,
    estimate_table_bytes,
)
from gaugeworks.sources.scratch import checkpoint_with_metrics, materialize_to_parquet

Weights = Mapping[str | None, float] | Callable[[Column], Column]

_HASH_BITS = 60
_BUCKET_BITS = 10
_PLAN_COLUMNS = ["source", "budget", "source_size", "target", "passes"]
_ADDED_COLUMNS = ["budget", "size", "source_size", "target", "copies"]


def word_count(text: Column) -> Column:
    """Count words, defined as runs of characters other than ASCII whitespace."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def cycling_weights(*cycle: float) -> Callable[[Column], Column]:
    """Assign the weights to sources round-robin, in code-point order with nulls last."""

    def get_weight(source: Column) -> Column:
        position = F.row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        return F.lit(list(cycle))[position % len(cycle)]

    return get_weight


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budgets: Sequence[float] = (1.0,),
    max_passes: float = 3.0,
    seed: int = 0,
    size: Column | None = None,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Compute how many `copies` of each document to include, with one row per document and budget.

    A `budget` is a multiple of the corpus size, allocated to sources by weight. Each `target` is
    capped at `max_passes` times its `source_size`, and the excess is redistributed by weight. The
    word count sampled from a source is within half a document of its target. `size` defaults to
    the word count of `text`. Sampling depends only on ids, sizes, sources and the seed.

    `weights` maps sources to weights, or builds an expression over a table with one row per source.
    Sources without a positive weight are not sampled. Null is treated as a regular source, and null
    text has size 0. Within a source, rows sharing an id (including null) are sampled together.
    """
    size = word_count(text_or_empty("text")) if size is None else size
    sampling_cols = [
        F.col(source_col).cast("string").alias("source"),
        F.coalesce(size.cast("long"), F.lit(0)).alias("size"),
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_col), 64 - _HASH_BITS).alias(
            "hash"
        ),
    ]
    doc_sizes = materialize_to_parquet(docs.select(*sampling_cols), "sizes")
    targets = _compute_targets(doc_sizes, weights, budgets, max_passes)
    mixed = join_null_safe(
        docs.select(pack_row(docs), *sampling_cols),
        _add_hash_thresholds(doc_sizes, targets),
        ["source"],
        "left",
    )
    copies = F.col("passes") + (F.col("hash") < F.col("threshold")).cast("long")
    return unpack_row(mixed.withColumn("copies", copies), *_ADDED_COLUMNS)


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row `copies` times, adding a zero-based `copy` index."""
    copy_indices = F.when(
        F.col("copies") > 0, F.sequence(F.lit(0), F.col("copies") - 1)
    )
    return mixed.withColumn("copy", F.explode(copy_indices))


def _source_weight(weights: Weights, source: Column) -> Column:
    if callable(weights):
        return weights(source)
    named_weights = {
        name: float(weight) for name, weight in weights.items() if name is not None
    }
    lookup = F.map_from_arrays(
        F.lit(list(named_weights)), F.lit(list(named_weights.values()))
    )
    mapped_weight = F.try_element_at(lookup.cast("map<string, double>"), source)
    return F.when(source.isNull(), float(weights.get(None, 0))).otherwise(mapped_weight)


def _compute_targets(
    doc_sizes: DataFrame, weights: Weights, budgets: Sequence[float], max_passes: float
) -> DataFrame:
    """Compute the target size and the number of full passes for each source and budget.

    Uses water-filling: sources saturate in order of limit / weight. Assuming any prefix of that
    order is saturated gives the rest a rate per unit weight, and the true rate is the maximum.
    """
    weight = F.greatest(
        _source_weight(weights, F.col("source")).cast("double"), F.lit(0.0)
    )
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumns(
        {"weight": weight, "limit": F.col("source_size") * max_passes}
    )
    sources = sources.withColumn(
        "budget", F.explode(F.lit(sorted(set(map(float, budgets)))))
    )

    budget_window = Window.partitionBy("budget")
    saturation_window = budget_window.orderBy(
        F.try_divide("limit", "weight").asc_nulls_last(), "source"
    )
    preceding_window = saturation_window.rowsBetween(Window.unboundedPreceding, -1)
    budget_words = F.col("budget") * F.sum("source_size").over(budget_window)
    remaining_words = budget_words - F.zeroifnull(F.sum("limit").over(preceding_window))
    remaining_weight = F.sum("weight").over(budget_window) - F.zeroifnull(
        F.sum("weight").over(preceding_window)
    )
    rate = F.when(
        F.col("weight") > 0, remaining_words / F.greatest(remaining_weight, "weight")
    )
    allocation = F.coalesce(
        F.max("rate").over(budget_window) * F.col("weight"), F.lit(0.0)
    )
    passes = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    return (
        sources.withColumn("rate", rate)
        .withColumn("target", F.least(allocation, "limit"))
        .withColumn("passes", passes)
        .select(*_PLAN_COLUMNS)
    )


def _add_hash_thresholds(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add the hash threshold below which documents get one extra copy beyond the full passes.

    The search tracks a boundary bucket by its hash `prefix`, with its word count (`inside`) and the
    words still needed from it (`wanted`). It stops when no boundary bucket has two distinct hashes.
    """
    remaining_words = F.col("target") - F.col("passes") * F.col("source_size")
    search_state = targets.withColumns(
        {
            "prefix": F.lit(0).cast("long"),
            "wanted": F.greatest(remaining_words, F.lit(0.0)),
            "inside": F.col("source_size"),
            "divisible": remaining_words > 0,
        }
    )
    shift = _HASH_BITS
    while True:
        search_state, metrics = checkpoint_with_metrics(
            search_state,
            size=estimate_table_bytes(search_state),
            unsettled=F.count_if("divisible"),
        )
        if metrics["unsettled"] == 0:
            break
        shift -= _BUCKET_BITS
        search_state = _refine_boundary_buckets(
            doc_sizes, search_state, metrics["size"], shift
        )
    round_up = (2 * F.col("wanted") > F.col("inside")).cast("long")
    boundary_hash = F.shiftleft(F.col("prefix") + round_up, shift)
    threshold = F.when(remaining_words > 0, boundary_hash).otherwise(0)
    return broadcast_if_small(
        search_state.select(*_PLAN_COLUMNS, threshold.alias("threshold")),
        metrics["size"],
    )


def _refine_boundary_buckets(
    doc_sizes: DataFrame, search_state: DataFrame, state_bytes: int, shift: int
) -> DataFrame:
    """Split each boundary bucket and keep the sub-bucket where the running total crosses `wanted`."""
    prefixed = doc_sizes.withColumn(
        "prefix", F.shiftright("hash", shift + _BUCKET_BITS)
    )
    boundary_docs = join_null_safe(
        prefixed, broadcast_if_small(search_state, state_bytes), ["source", "prefix"]
    )
    histogram = boundary_docs.groupBy(
        *_PLAN_COLUMNS, "wanted", F.shiftright("hash", shift).alias("prefix")
    ).agg(
        F.sum("size").alias("inside"),
        (F.min("hash") < F.max("hash")).alias("divisible"),
    )
    hash_window = Window.partitionBy("source", "budget").orderBy("prefix")
    remaining_words = F.col("wanted") - (
        F.sum("inside").over(hash_window) - F.col("inside")
    )
    is_last = F.lead("prefix").over(hash_window).isNull()
    return (
        histogram.withColumns({"wanted": remaining_words, "is_last": is_last})
        .filter(
            (F.col("wanted") >= 0)
            & ((F.col("wanted") < F.col("inside")) | F.col("is_last"))
        )
        .withColumn("divisible", F.col("divisible") & (F.col("wanted") > 0))
        .drop("is_last")
    )
