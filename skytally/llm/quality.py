"""Quality rules based on per-document text metrics and per-host boilerplate detection.

Uses only built-in Spark expressions. Boilerplate detection shuffles line hashes instead of text.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_repeat,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    flatten,
    get,
    greatest,
    isnotnull,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
    zip_with,
)

from skytally.llm.columns import (
    annotate,
    bind,
    document_keys,
    named,
    null_to_empty,
    temp_column_name,
)
from skytally.llm.runtime import interim_steps, materialise_lookup
from skytally.llm.tables import read_documents
from skytally.operators.joins import lookup

QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)

# In Spark's regular expressions, \s matches only the space and the characters 0x09 to 0x0D.
_WORD_PATTERN = r"\S+"
_SYMBOL_PATTERN = "[#*$%&|<>]"


def _items_with_duplicate_keys(
    items: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the items whose key is not unique. Items must sort by their key first."""

    def filter_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: (key(item) == key(get(sorted_items, i + 1)))
            | (key(item) == key(get(sorted_items, i - 1))),
        )

    return bind(sort_array(items), filter_adjacent_duplicates)


def _words_in_repeated_triples(words: Column) -> Column:
    """Count the words covered by repeated trigrams.

    Candidates are found cheaply by sorting longs that pack a hash and a position, then verified by
    comparing their words.
    """

    def get_trigram(pos: Column) -> list[Column]:
        return [words[pos], words[pos + 1], words[pos + 2]]

    def unpack_trigram(packed: Column) -> Column:
        pos = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *get_trigram(pos)).alias("triple"), pos.alias("at")
        )

    start_words = F.slice(words, 1, greatest(size(words) - 2, lit(0)))
    packed = transform(
        start_words,
        lambda _, pos: shiftleft(F.hash(*get_trigram(pos)).cast("long"), 32).bitwiseOR(
            pos
        ),
    )
    candidates = transform(
        _items_with_duplicate_keys(packed, lambda item: shiftright(item, 32)),
        unpack_trigram,
    )
    repeated = _items_with_duplicate_keys(candidates, lambda item: item["triple"])
    covered_positions = transform(
        repeated, lambda item: sequence(item["at"], item["at"] + 2)
    )
    return size(array_distinct(flatten(covered_positions))).cast("long")


def compute_text_metrics(
    text: Column, min_words: int = 50, max_repeat_percent: int = 50
) -> Column:
    """Compute a struct of `QUALITY_METRICS` for a non-null text, in O(n log n) time for n words.

    `n_dup_lines` counts non-blank lines that duplicate an earlier line, and `n_repeat_words` counts
    the words covered by repeated trigrams. A text fails if it is too short or too repetitive.
    """
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    n_dup_lines = bind(lines, lambda lines: size(lines) - size(array_distinct(lines)))

    def build_metrics(words: Column, n_repeat_words: Column) -> Column:
        n_words = size(words).cast("long")
        failed = (n_words < min_words) | (
            100 * n_repeat_words > max_repeat_percent * n_words
        )
        return struct(
            n_words.alias("n_words"),
            F.length(array_join(words, "")).cast("long").alias("word_chars"),
            regexp_count(text, lit(_SYMBOL_PATTERN)).cast("long").alias("n_symbols"),
            n_dup_lines.cast("long").alias("n_dup_lines"),
            n_repeat_words.alias("n_repeat_words"),
            failed.alias("base_failed"),
        )

    return bind(
        regexp_extract_all(text, lit(_WORD_PATTERN), 0),
        lambda words: bind(
            _words_in_repeated_triples(words), lambda count: build_metrics(words, count)
        ),
    )


def _line_hashes(text: Column) -> Column:
    """Hash each line after normalising case, whitespace and numbers. Blank lines map to null."""
    normalised = regexp_replace(lower(text), "[0-9]+", "0")
    collapsed = regexp_replace(
        regexp_replace(normalised, r"[\t\x0B\f\r]", " "), "  +", " "
    )
    return transform(
        split(collapsed, "\n"),
        lambda line: when(trim(line) != "", xxhash64(trim(line))),
    )


def _find_boilerplate(
    documents: DataFrame, keys: dict[str, Column], max_documents: int, max_share: float
) -> DataFrame:
    """Return the sorted boilerplate line numbers, as `lines`, for each document that has any."""
    with interim_steps(documents.sparkSession) as materialise:
        content_hash = xxhash64(null_to_empty())
        line_hashes = _line_hashes(null_to_empty())
        hashed = materialise(
            documents.select(
                *named({**keys, "content": content_hash, "hashes": line_hashes})
            )
        )
        lines = hashed.select(
            *keys, "content", posexplode("hashes").alias("number", "line")
        )
        lines = lines.filter(isnotnull("line"))
        host_counts = hashed.groupBy("host").agg(
            count_distinct("content").alias("hosted")
        )
        frequent_lines = (
            lines.groupBy("line", "host")
            .agg(count_distinct("content").alias("holders"))
            .filter(col("holders") > max_documents)
        )
        exceeds_max_share = col("holders") > max_share * col("hosted")
        boilerplate = lookup(frequent_lines, host_counts, ["host"], "inner").filter(
            exceeds_max_share
        )
        matches = lines.join(
            materialise(boilerplate.select("line", "host")),
            ["line", "host"],
            "left_semi",
        )
        line_numbers = sort_array(collect_set("number")).alias("lines")
        return materialise_lookup(matches.groupBy(*keys).agg(line_numbers))


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def build_mask_chunk(line_number: Column, index: Column) -> Column:
        gap = line_number - coalesce(get(line_numbers, index - 1), lit(-1)) - 1
        return array_append(array_repeat(lit(None).cast("boolean"), gap), True)

    removal_mask = flatten(transform(line_numbers, build_mask_chunk))
    lines = zip_with(
        split(text, "\n"), removal_mask, lambda line, flag: when(flag.isNull(), line)
    )
    return when(line_numbers.isNull(), text).otherwise(array_join(lines, "\n"))


def apply_quality_rules(
    documents: DataFrame,
    host: str = "source",
    max_documents: int = 10,
    max_share: float = 0.01,
    max_removed_share: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Remove boilerplate lines from `text` and evaluate the quality rules for each document.

    A normalised line is boilerplate for a host if it appears in more than `max_documents` of the
    host's documents and in more than `max_share` of them. Exact duplicates count as one document,
    so duplicate texts and rows are not penalised. A null host is treated as a host of its own.

    Adds the `QUALITY_METRICS` of the original text, `n_removed_lines`, `depleted` (the removed
    lines held more than `max_removed_share` of the characters) and `kept` (neither failed nor
    depleted). A null or empty text is unchanged, has metrics of 0, and fails as too short.

    Long texts are not truncated, ids may be null, and empty input produces empty output. Other
    columns are preserved unless an output column has the same name.
    """
    keys = {**document_keys(), "host": xxhash64(host)}
    boilerplate = _find_boilerplate(documents, keys, max_documents, max_share)

    # Compute metrics before the join to avoid shuffling text when only the results are selected.
    metrics_col = temp_column_name()
    line_lengths_col = temp_column_name()
    with_metrics = documents.withColumns(
        {
            metrics_col: compute_text_metrics(
                null_to_empty(), min_words, max_repeat_percent
            ),
            line_lengths_col: transform(
                split(null_to_empty(), "\n"), lambda line: F.length(line)
            ),
        }
    )

    def build_output_columns(matched: Column) -> dict[str, Column]:
        line_numbers = coalesce(matched["lines"], array())
        removed_chars = aggregate(
            line_numbers, lit(0), lambda acc, i: acc + col(line_lengths_col)[i]
        )
        total_chars = aggregate(
            line_lengths_col, lit(0), lambda acc, length: acc + length
        )
        is_depleted = removed_chars > max_removed_share * total_chars
        return {
            "text": _remove_lines(col("text"), matched["lines"]),
            **{name: col(metrics_col)[name] for name in QUALITY_METRICS},
            "n_removed_lines": size(line_numbers).cast("long"),
            "depleted": is_depleted,
            "kept": ~col(metrics_col)["base_failed"] & ~is_depleted,
        }

    return annotate(with_metrics, boilerplate, keys, build_output_columns).drop(
        metrics_col, line_lengths_col
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, boilerplate line count and whether it is kept."""
    evaluated = apply_quality_rules(read_documents(spark, data_dir))
    return evaluated.select(
        "doc_id", *QUALITY_METRICS, "kept", "n_removed_lines", "depleted"
    )
