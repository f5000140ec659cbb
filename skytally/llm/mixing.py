"""Resample a corpus to target word counts by rounding balanced rates to integer copy counts.

Documents are only counted and joined to lookups, never sorted or collected into groups, so skewed
sources are safe. They are hashed into buckets (the `lot` column) within their *cell* (their values
in the mixing columns) and length class, and all planning uses the per-bucket word totals.
"""

import itertools
from collections.abc import Hashable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    length,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from skytally.llm.balancing import fit_sampling_rates
from skytally.llm.columns import annotate, named, null_to_empty, temp_column_name
from skytally.llm.runtime import (
    keep,
    materialise_lookup,
    prepare_workers,
    create_local_table,
)
from skytally.llm.tables import read_documents
from skytally.llm.units import word_count

Amounts = Mapping[Hashable, float]

MAX_TARGETS = 200_000
_NUM_BUCKETS = 256


def capped_targets(
    sizes: Amounts, weights: Amounts, total: float, max_copies: float
) -> Amounts:
    """Allocate `total` by positive weights, capping each group at `max_copies` times its size.

    The excess from capped groups is redistributed to the others by weight.
    """
    targets = {}
    remaining_weight = sum(weights[group] for group in sizes)
    for group in sorted(sizes, key=lambda group: sizes[group] / weights[group]):
        targets[group] = float(
            min(max_copies * sizes[group], total * weights[group] / remaining_weight)
        )
        total -= targets[group]
        remaining_weight -= weights[group]
    return targets


def _round_with_carry(
    word_counts: list[int], fraction: float, draws: list[float]
) -> list[bool]:
    """Select buckets totalling about `fraction` of the words, carrying rounding error forward."""
    remaining = sum(word_counts)
    quota, selected = fraction * remaining, []
    for size, draw in zip(word_counts, draws):
        remaining -= size
        overshoot = max(size - quota, 0)
        shortfall = max(quota - remaining, 0)
        if overshoot or shortfall:
            selected.append(overshoot < shortfall)
        else:
            selected.append(quota - fraction * remaining > draw * size)
        quota -= size * selected[-1]
    return selected


def _round_cell(lots: pa.Table) -> pa.Table:
    """Round a cell's rate per bucket, long documents first so that short ones absorb the error."""
    lots = lots.sort_by([("length_class", "descending"), ("lot", "ascending")])
    fraction = lots["rate"][0].as_py() % 1
    selected = _round_with_carry(
        lots["words"].to_pylist(), fraction, lots["draw"].to_pylist()
    )
    return lots.append_column("rounded_up", pa.array(selected))


class Mixer:
    """Aggregates word counts over the `by` columns once, and resamples `documents` to any targets.

    `size` overrides the default measure, the word count of `text`, for example with a token count.
    A null size or text counts as 0, and null is a regular grouping value in `by`. Duplicate rows
    are each counted and get the same result.

    Long texts are not truncated, ids may be null, and empty input gives empty output. Other columns
    are preserved unless an output column has the same name.
    """

    def __init__(
        self,
        documents: DataFrame,
        by: Sequence[str],
        size: Column | None = None,
        seed: int = 0,
    ):
        self._groups = {column: f"group{i}" for i, column in enumerate(by)}
        self._size, self._seed = temp_column_name(), seed
        size = (
            word_count(null_to_empty())
            if size is None
            else coalesce(size.cast("long"), lit(0))
        )
        self._documents = documents.withColumn(self._size, size)
        self._stratum = {group: col(column) for column, group in self._groups.items()}
        self._stratum["length_class"] = length(F.bin(self._size))
        self._lot = pmod(xxhash64("doc_id", lit(seed)), lit(_NUM_BUCKETS)).cast("short")
        buckets = self._documents.groupBy(*named({**self._stratum, "lot": self._lot}))
        self._lots = keep(buckets.agg(F.sum(self._size).alias("words")))

    def sizes(self, column: str) -> dict[Hashable, int]:
        """Return word totals by `column` value. Raises ValueError above `MAX_TARGETS` values."""
        totals = (
            self._lots.groupBy(self._groups[column])
            .agg(F.sum("words"))
            .take(MAX_TARGETS + 1)
        )
        if len(totals) > MAX_TARGETS:
            raise ValueError(
                f"{column} has more than {MAX_TARGETS} values to set targets for"
            )
        return dict(map(tuple, totals))

    def _cells(self, targets: Mapping[str, Amounts]) -> DataFrame:
        spark = self._lots.sparkSession
        cells = self._lots.groupBy(*self._groups.values()).agg(
            F.sum("words").alias("words")
        )
        cells = cells.withColumn("constraints", array().cast("array<int>"))
        indices = itertools.count()

        def add_constraint(match: Column) -> dict[str, Column]:
            return {
                "constraints": array_compact(
                    array_append("constraints", match["number"])
                )
            }

        for column, amounts in targets.items():
            group = self._groups[column]
            schema = f"value {cells.schema[group].dataType.simpleString()}, number int"
            constraints = create_local_table(
                spark, [(value, next(indices)) for value in amounts], schema
            )
            cells = annotate(
                cells, broadcast(constraints), {"value": col(group)}, add_constraint
            )
        return keep(cells.hint("rebalance"))

    def _plan(self, rates: DataFrame) -> DataFrame:
        """Build the sampling plan: the `rate` and `rounded_up` buckets by cell and length class."""
        groups = list(self._groups.values())
        draw = xxhash64(*self._stratum, "lot", lit(self._seed)) / 2.0**64 + 0.5
        buckets = annotate(
            self._lots,
            rates,
            {group: col(group) for group in groups},
            lambda cell: {"rate": cell["rate"], "draw": draw},
        )
        prepare_workers(buckets.sparkSession)
        schema = StructType(list(buckets.schema)).add("rounded_up", "boolean")
        rounded = buckets.groupBy(*groups).applyInArrow(_round_cell, schema)
        selected = collect_list(when(col("rounded_up"), col("lot"))).alias("rounded_up")
        return materialise_lookup(rounded.groupBy(*self._stratum, "rate").agg(selected))

    def mix(self, targets: Mapping[str, Amounts], max_copies: int = 2) -> DataFrame:
        """Return the documents with their `size`, sampling `rate` and integer number of `copies`.

        `targets[column][value]` is the target word count for that value, and several columns can be
        balanced at once. Values without a target are unconstrained. The result is deterministic for
        the same rows and seed. Raises ValueError if the targets are infeasible.
        """
        flat_targets = [
            amount for amounts in targets.values() for amount in amounts.values()
        ]
        if len(flat_targets) > MAX_TARGETS:
            raise ValueError(f"There are more than {MAX_TARGETS} targets")
        plan = self._plan(
            fit_sampling_rates(
                self._cells(targets), np.array(flat_targets, float), max_copies
            )
        )

        def build_sampling_columns(stratum: Column) -> dict[str, Column]:
            extra = array_contains(stratum["rounded_up"], self._lot).cast("int")
            base = floor(stratum["rate"]).cast("int")
            return {
                "size": col(self._size),
                "rate": stratum["rate"],
                "copies": base + extra,
            }

        return annotate(
            self._documents, plan, self._stratum, build_sampling_columns
        ).drop(self._size)


def mix_sources(
    documents: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    scale: float = 1.5,
    max_copies: int = 2,
    size: Column | None = None,
) -> DataFrame:
    """Allocate `scale` times the corpus size across sources, assigning `weights` round-robin.

    Sources are sorted by code point, nulls last. Returns the columns of `Mixer.mix` plus the
    `source_size` and `target` of each row's source. A source with no words gets no copies.
    """
    mixer = Mixer(documents, ["source"], size)
    sizes = mixer.sizes("source")
    sources = sorted(sizes, key=lambda source: (source is None, source))
    sizes = {source: sizes[source] for source in sources}
    source_weights = dict(zip(sources, itertools.cycle(weights)))
    targets = capped_targets(
        sizes, source_weights, scale * sum(sizes.values()), max_copies
    )
    allocations = create_local_table(
        documents.sparkSession,
        [(source, sizes[source], targets[source]) for source in sources],
        "source string, size long, target double",
    )
    return annotate(
        mixer.mix({"source": targets}, max_copies),
        broadcast(allocations),
        {"source": col("source")},
        lambda allocation: {
            "source_size": allocation["size"],
            "target": allocation["target"],
        },
    )


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row `copies` times, adding a zero-based `copy` index."""
    copy_indices = when(col("copies") > 0, sequence(lit(0), col("copies") - 1))
    return mixed.withColumn("copy", explode(copy_indices))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words each document contributes to a weighted mix of 1.5 times the corpus size."""
    size = word_count(null_to_empty()).alias("size")
    doc_sizes = keep(read_documents(spark, data_dir).select("doc_id", "source", size))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mix_sources(doc_sizes, size=col("size")).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )
