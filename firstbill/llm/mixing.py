r"""Mix sources to target weights with weighted fair queueing, using only DataFrame functions.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is the cumulative size
of its queue, including the document itself, divided by the source's target. All queues are range-sorted by finish
time and truncated at the budget, so every prefix of the mix also has the target proportions. Only sizes and keys are
sorted: a document's hash determines whether it precedes its queue's cutoff, which avoids shuffling the text.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from firstbill.llm.tables import broadcast_if_small, row_key, with_running_sums
from firstbill.sources.workspace import Materializer, scratch, store

Weights = Mapping[str | None, float] | Sequence[float]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return zeroifnull(regexp_count(text, lit(_WORD_PATTERN)))


def _document_key() -> Column:
    return row_key("doc_id", isnull("source"), "source", "text").alias("document")


def _source_key() -> Column:
    return struct("source").alias("queue")


def _shuffle_key(seed: int, epoch_col: str) -> Column:
    """Return the pseudorandom sort key that orders a document within its queue for an epoch."""
    return xxhash64(lit(seed), epoch_col, "document")


def _join_slots_to_documents(slots: DataFrame, docs: DataFrame) -> DataFrame:
    """Join each slot's ``position`` to the ``columns`` of its document."""
    return (
        docs.drop("queue")
        .dropDuplicates(["document"])
        .join(slots.select("document", "position"), "document")
    )


@dataclass(frozen=True)
class MixPlan:
    """A planned mix: per-row sizes, per-source targets and the ordered schedule of ``slots``."""

    docs: DataFrame
    sizes: DataFrame
    targets: DataFrame
    slots: DataFrame
    has_size: Column
    seed: int

    def report(self) -> DataFrame:
        """Return each input row's ``size``, source size and ``target``, sampled size (``taken``) and ``copies``."""
        copies = self.slots.groupBy("row").agg(
            count("*").alias("copies"), F.sum("size").alias("taken")
        )
        rows = (
            self.sizes.join(copies, "row", "left")
            .fillna(0, ["copies", "taken"])
            .join(broadcast_if_small(self.targets), "queue")
        )
        return rows.select(
            "document.doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "queue.source",
            "copies",
        )

    def documents(self, position_col: str | None = None) -> DataFrame:
        """Return each input row once per sampled copy. Rows with the same ID, source and text are interchangeable.

        If ``position_col`` is given, that column holds the cumulative size of the mix before the row. Sort by it to
        get the mix order. Adding it costs one shuffle of the text.
        """
        # Match the stored key type up front, since a cast in the join would trigger another shuffle.
        document_key = (
            _document_key()
            .cast(self.slots.schema["document"].dataType)
            .alias("document")
        )
        keyed_docs = self.docs.filter(self.has_size).select(
            document_key, _source_key(), struct("*").alias("columns")
        )
        if position_col:
            with_position = col("columns").withField(position_col, col("position"))
            return (
                _join_slots_to_documents(self.slots, keyed_docs)
                .withColumn("columns", with_position)
                .select("columns.*")
            )

        cutoffs = self._cuts()
        sort_key = _shuffle_key(self.seed, "last.epoch")
        in_last_epoch = (sort_key < col("last.draw")) | (
            sort_key == col("last.draw")
        ) & ~col("splits_repeats")
        copies = array_repeat(lit(0), col("last.epoch") - 1 + in_last_epoch.cast("int"))
        sampled = (
            keyed_docs.join(cutoffs, "queue")
            .select("columns", explode(copies))
            .select("columns.*")
        )
        split_keys = cutoffs.filter("splits_repeats").select(
            "last.epoch", "last.document"
        )
        if split_keys.isEmpty():
            return sampled
        duplicates = _join_slots_to_documents(
            self.slots.join(split_keys, ["epoch", "document"], "semi"),
            keyed_docs.join(split_keys, "document", "semi"),
        )
        return sampled.union(duplicates.select("columns.*"))

    def _cuts(self) -> DataFrame:
        """Return each queue's ``last`` slot and whether the cutoff splits a group of duplicate rows."""
        last_slot = F.max(struct("epoch", "draw", "row", "document")).alias("last")
        is_excluded_duplicate = (col("document") == col("last.document")) & (
            col("row") > col("last.row")
        )
        with scratch(self.docs.sparkSession) as materialize:
            queued = self.sizes.join(
                broadcast_if_small(
                    materialize(self.slots.groupBy("queue").agg(last_slot))
                ),
                "queue",
            )
            return broadcast_if_small(
                store(
                    queued.groupBy("queue", "last").agg(
                        bool_or(is_excluded_duplicate).alias("splits_repeats")
                    )
                )
            )


def _with_weights(
    sources: DataFrame, weights: Weights, materialize: Materializer
) -> DataFrame:
    source = col("queue.source")
    if isinstance(weights, Mapping):
        cases = [
            when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))
    ranked = with_running_sums(
        sources, [source.asc_nulls_last()], {"rank": lit(1)}, keep=materialize
    )
    weight_array = lit([float(weight) for weight in weights])
    return ranked.withColumn(
        "weight", weight_array[(col("rank") - 1) % len(weights)]
    ).drop("rank")


def _with_targets(
    sources: DataFrame, budget: float, max_epochs: int, materialize: Materializer
) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess over a source's capacity to the other sources.

    Sources are exhausted in order of capacity per unit weight. Each prefix of exhausted sources implies an allocation
    per unit weight for the rest, and the correct allocation is the maximum of these candidates.
    """
    capacity = col("source_size") * max_epochs
    weight = col("weight")
    sums = {"dry_supply": capacity, "dry_weight": weight}
    cumulative = with_running_sums(
        sources.filter(weight > 0), [capacity / weight, "queue"], sums, keep=materialize
    )
    total_weight = sources.agg(zeroifnull(F.sum(weight))).first()[0]
    allocation = try_divide(
        budget - (col("dry_supply") - capacity),
        total_weight - col("dry_weight") + weight,
    )
    target_per_weight = cumulative.agg(zeroifnull(F.max(allocation))).first()[0]
    return sources.withColumn(
        "target", least(capacity.cast("double"), weight * target_per_weight)
    )


def _build_schedule(
    queued: DataFrame,
    budget: float,
    max_epochs: int,
    seed: int,
    materialize: Materializer,
) -> DataFrame:
    num_epochs = least(ceil(col("target") / col("source_size")), lit(max_epochs)).cast(
        "int"
    )
    copies = queued.withColumn("epoch", explode(sequence(lit(1), num_epochs)))
    shuffled = copies.withColumn("draw", _shuffle_key(seed, "epoch")).drop(
        "source_size", "weight"
    )
    size = col("size")
    queues = with_running_sums(
        shuffled,
        ["epoch", "draw", "row"],
        {"served": size},
        by=["queue"],
        keep=materialize,
    )
    # Stop each source at its target so it can't use budget left over when another source's document doesn't fit.
    eligible = queues.filter(col("served") - size < col("target"))
    with_finish_time = eligible.withColumn(
        "finish", col("served") / col("target")
    ).drop("served", "target")
    merged = with_running_sums(
        with_finish_time, ["finish", "queue"], {"mixed": size}, keep=materialize
    )
    return (
        merged.filter(col("mixed") <= budget)
        .withColumn("position", col("mixed") - size)
        .drop("mixed")
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    size: Column | None = None,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix with a budget of ``share`` times the total size of all documents.

    ``weights`` maps each ``source`` to its weight, defaulting to 0. A sequence is assigned round-robin to the sources
    in code point order. Each target is capped at ``max_epochs`` times the source's size. ``size`` is the row size
    expression and defaults to the word count. Documents are never truncated: each source ends within one of its
    documents of its target, and the total never exceeds the budget. The shuffle order is determined by the seed
    alone, and ties are broken by source.

    A null source is treated as a separate source and sorts last. Rows of size 0, such as null or empty text, are never
    sampled. Rows with null or duplicate IDs still count. Other columns pass through. Empty input gives an empty mix.
    """
    values = weights.values() if isinstance(weights, Mapping) else weights
    if not values or min(values) < 0 or share < 0 or max_epochs < 1:
        raise ValueError(
            "a mix needs weights, none of them negative, a share of 0 or more and at least one epoch"
        )
    row_size = (
        zeroifnull(word_count(col("text")) if size is None else size)
        .cast("long")
        .alias("size")
    )
    has_size = (
        col("text").rlike(_WORD_PATTERN) if size is None else size.cast("long") > 0
    )
    # The row ID only distinguishes identical rows. It is stable once materialized.
    row_id = monotonically_increasing_id().alias("row")
    sizes = store(docs.select(row_id, _document_key(), _source_key(), row_size))
    with scratch(docs.sparkSession) as materialize:
        sources = materialize(
            sizes.groupBy("queue").agg(F.sum("size").alias("source_size"))
        )
        budget = float(share * sources.agg(zeroifnull(F.sum("source_size"))).first()[0])
        targets = store(
            _with_targets(
                materialize(_with_weights(sources, weights, materialize)),
                budget,
                max_epochs,
                materialize,
            )
        )
        queued = sizes.filter(col("size") > 0).join(
            broadcast_if_small(targets).filter(col("target") > 0), "queue"
        )
        return MixPlan(
            docs,
            sizes,
            targets,
            store(_build_schedule(queued, budget, max_epochs, seed, materialize)),
            has_size,
            seed,
        )
