"""Mix sources to target weights with exact word budgets, using only DataFrame operations.

Each document gets a hash key that gives its source a reproducible random order. The key's high bits
split a source of any size into evenly sized ranges. A document's offset in its source is the total
of the preceding ranges plus a running sum within its own, so no window spans more than one range of
documents. A source's budget is then a number of full epochs plus a partial epoch up to an offset.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    call_function,
    coalesce,
    col,
    explode,
    floor,
    format_string,
    greatest,
    inline,
    isnull,
    least,
    length,
    lit,
    regexp_count,
    regexp_substr,
    sequence,
    shiftright,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from shardwise.llm.expressions import WHITESPACE_PATTERN, WORD_PATTERN
from shardwise.operators.sequences import number_rows, running_totals
from shardwise.session import shuffle_partitions
from shardwise.workspace import materialize

_RANGES_PER_PARTITION = 16


@dataclass(frozen=True)
class MixConfig:
    """Source weights and size limits for a data mix.

    Attributes:
        weights: A mapping by source, where ``None`` is the null source and unlisted sources get
            weight 0, or a sequence assigned round-robin to sources in code point order, null last.
        total_ratio: The size of the mix as a multiple of the size of the corpus.
        max_epochs: Caps each target at this multiple of its source's size. The excess is
            redistributed by weight among the sources that are still below their caps.
        seed: Random seed for the document order.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total_ratio: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.total_ratio, self.max_epochs) < 0:
            raise ValueError(
                "a recipe needs weights, and none of its amounts may be negative"
            )


DEFAULT_MIX_CONFIG = MixConfig(weights=(5, 2, 1), total_ratio=1.5, max_epochs=2)


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many words to sample from each row of ``docs``.

    A null text has zero words and a null source is treated as a separate source. Duplicate rows and
    rows with null or duplicate ids all count. Other columns are ignored. The result is
    deterministic regardless of partitioning.

    Returns:
        ``doc_id``, ``source``, ``size`` in words, ``source_size``, the source's ``target``, the
        ``offset`` of the row's first word in the shuffled source, and the words ``taken`` across
        all epochs. Per source, ``taken`` sums to the target, rounded to a whole word.
    """
    sized_docs = materialize(docs.select("doc_id", *_sampling_columns(config)))
    return _allocate_word_budget(sized_docs, config).select(
        "doc_id", "source", "size", "source_size", "target", "offset", "taken"
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Build the mix described by ``plan_mix``, with the same columns as ``docs``.

    A document appears once per epoch that samples it; documents without words are dropped. In each
    source, the copy that exhausts the budget is truncated at that word and its ``n_chars`` updated.
    """
    plan = _allocate_word_budget(
        docs.select(struct("*").alias("row"), *_sampling_columns(config)), config
    )
    remaining_per_epoch = sequence("taken", lit(1), -col("size"))
    copies = plan.filter("taken > 0").select(
        "row", "size", explode(remaining_per_epoch).alias("left")
    )
    prefix_pattern = format_string(
        f"(?:{WHITESPACE_PATTERN}*+{WORD_PATTERN}+){{%d}}+", copies.left
    )
    prefix = regexp_substr(copies.row.text, prefix_pattern)
    truncated = copies.row.withField("text", prefix)
    if "n_chars" in docs.columns:
        truncated = truncated.withField(
            "n_chars", length(prefix).cast(docs.schema["n_chars"].dataType)
        )
    output_row = when(copies.left < copies.size, truncated).otherwise(copies.row)
    return copies.select(inline(array(output_row)))


def _sampling_columns(config: MixConfig) -> list[Column]:
    return [
        col("source"),
        regexp_count(coalesce("text", lit("")), lit(WORD_PATTERN))
        .cast("bigint")
        .alias("size"),
        xxhash64(lit(config.seed), "doc_id", "text").alias("key"),
    ]


def _allocate_word_budget(sized_docs: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``source_size``, ``target``, ``offset`` and ``taken``, shuffling the rows once."""
    range_bits = (
        _RANGES_PER_PARTITION * shuffle_partitions(sized_docs.sparkSession)
    ).bit_length()
    # A struct join key also matches null sources. Casting it to its materialized type lets the
    # join and the window share a shuffle.
    stored_type = f"struct<source: {dict(sized_docs.dtypes)['source']}, number: bigint>"
    docs_with_range = sized_docs.withColumn(
        "range", struct("source", shiftright("key", 64 - range_bits)).cast(stored_type)
    )
    range_totals = materialize(
        docs_with_range.groupBy("range").agg(F.sum("size").alias("words"))
    )
    sources = range_totals.groupBy("range.source").agg(
        F.sum("words").alias("source_size")
    )
    targets = _compute_source_targets(sources, config)

    source_window = Window.partitionBy("range.source").orderBy("range.number")
    range_offsets = range_totals.join(
        targets, col("range.source").eqNullSafe(col("source"))
    ).select(
        "range",
        "source_size",
        "target",
        (F.sum("words").over(source_window) - col("words")).alias("start"),
    )
    preceding_window = (
        Window.partitionBy("range")
        .orderBy("key")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    size = col("size")
    epoch_size = greatest("source_size", lit(1))
    max_words = floor(col("source_size") * config.max_epochs)
    budget = least(F.round("target").cast("bigint"), max_words)
    partial_epoch_words = greatest(
        lit(0), least(size, budget % epoch_size - col("offset"))
    )
    return (
        docs_with_range.withColumn(
            "within", zeroifnull(F.sum("size").over(preceding_window))
        )
        .join(range_offsets, "range")
        .withColumn("offset", col("start") + col("within"))
        .withColumn(
            "taken",
            call_function("div", budget, epoch_size) * size + partial_epoch_words,
        )
    )


def _compute_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's target by water-filling: proportional to its weight, up to its cap.

    Sources saturate in order of cap / weight. Assuming that only the sources before a given one are
    saturated gives a lower bound on the words per unit of weight. The bound is tight for one source.
    """
    weight, cap = col("weight"), col("cap")
    capacity = when(
        weight > 0, col("source_size") * float(config.max_epochs)
    ).otherwise(0.0)
    capped = materialize(
        _assign_source_weights(sources, config.weights).withColumn("cap", capacity)
    )
    cumulative = running_totals(
        capped.withColumn("full_at", try_divide(cap, weight)),
        [],
        ["full_at", "source"],
        {"caps_so_far": cap, "weights_so_far": weight},
        overall={"words": col("source_size"), "weights": weight},
    )
    remaining_words = col("words") * float(config.total_ratio) - (
        col("caps_so_far") - cap
    )
    remaining_weight = col("weights") - col("weights_so_far") + weight
    words_per_weight = (
        cumulative.filter(weight > 0)
        .agg(F.max(remaining_words / remaining_weight))
        .first()[0]
        or 0.0
    )
    return capped.select(
        "source", "source_size", least(cap, weight * words_per_weight).alias("target")
    )


def _assign_source_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        source_keys = transform(
            lit(list(weights)), lambda name: array(name.cast("string"))
        )
        weight_values = lit([0.0, *map(float, weights.values())])
        return sources.withColumn(
            "weight", weight_values[array_position(source_keys, array("source"))]
        )
    with_null_flag = sources.withColumn("is_null", isnull("source"))
    numbered = number_rows(with_null_flag, [], ["is_null", "source"], "number")
    weight = lit([*map(float, weights)])[(col("number") - 1) % len(weights)]
    return numbered.select("source", "source_size", weight.alias("weight"))
