"""Classify URLs by rules, falling back to a model trained on the rule-labelled URLs.

Two character n-gram models are fitted, one on allowed URLs and one on blocked URLs. A URL's score
is its mean log-likelihood ratio per character, and a holdout set calibrates the scores into
probabilities. Only built-in Spark expressions are used.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    exp,
    explode,
    explode_outer,
    isnotnull,
    lit,
    log,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    right,
    sha2,
    struct,
    translate,
    unhex,
    var_pop,
    when,
    xxhash64,
)

from skytally.llm.columns import annotate, null_to_empty
from skytally.llm.runtime import interim_steps, keep
from skytally.llm.tables import read_pages

ALLOW, BLOCK = VERDICTS = ("allow", "block")

_START, _END = "\x02", "\x03"
_ALPHABET_SIZE = 256
_FOLDS = 5
_MIN_VARIANCE = 1e-6


class Rule(NamedTuple):
    """Allow or block URLs on `host` and its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str


SITE_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def _parse_host_and_path(url: Column) -> dict[str, Column]:
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return {
        "host": translate(host, string.ascii_uppercase, string.ascii_lowercase),
        "path": path,
    }


def _match_longest_rule(rules: Sequence[Rule]) -> dict[str, Column]:
    matches = [
        when(
            concat(lit("."), "host").endswith(f".{host}")
            & col("path").startswith(path),
            struct(lit(host + path).alias("rule"), lit(verdict).alias("verdict")),
        )
        for verdict, host, path in sorted(
            rules, key=lambda rule: -len(rule.host + rule.path)
        )
    ]
    longest_match = coalesce(
        *matches, lit(None).cast("struct<rule: string, verdict: string>")
    )
    return {"rule": longest_match["rule"], "verdict": longest_match["verdict"]}


def _explode_characters(urls: DataFrame, order: int) -> DataFrame:
    """Explode each `url` into one row per `symbol` (end marker included) with its `history`."""
    padded_url = concat(lit(_START * order), lower("url"), lit(_END))
    ngrams = regexp_extract_all(padded_url, lit(f"(?s)(?=(.{{{order + 1}}}))."), 1)
    ngram = col("gram")
    ngram_parts = {
        "history": ngram.substr(1, order),
        "symbol": ngram.substr(order + 1, 1),
    }
    return (
        urls.withColumn("gram", explode_outer(ngrams))
        .withColumns(ngram_parts)
        .drop("url", "gram")
    )


def _context(length: int) -> Column:
    return right("history", lit(length))


def fit_models(
    examples: DataFrame, order: int, min_count: int, max_grams: int
) -> DataFrame:
    """Count each `symbol` after each `context` of up to `order` characters, per `verdict`.

    The models are variable-order. To bound their size, an n-gram is kept only if it occurs at least
    `min_count` times and is among the `max_grams` most frequent. Pruned n-grams back off to shorter
    contexts.
    """
    contexts = array(*map(_context, range(order + 1)))
    ngram_counts = (
        _explode_characters(examples, order)
        .groupBy("history", "symbol")
        .agg(
            *(
                count_if(col("verdict") == verdict).alias(verdict)
                for verdict in VERDICTS
            )
        )
        .withColumn("context", explode(contexts))
        .groupBy("context", "symbol")
        .agg(*(F.sum(verdict).alias(verdict) for verdict in VERDICTS))
    )
    total_count = col(ALLOW) + col(BLOCK)
    return (
        ngram_counts.filter(total_count >= min_count)
        .orderBy(-total_count, F.length("context"), "context", "symbol")
        .limit(max_grams)
    )


def _interpolate_probability(verdict: str) -> Column:
    count, total, n_distinct = (
        col(f"{verdict}_{suffix}") for suffix in ("count", "total", "kinds")
    )
    estimate = (coalesce(count, lit(0)) + n_distinct * col(verdict)) / (
        total + n_distinct
    )
    return when(total > 0, estimate).otherwise(col(verdict))


def score_urls(urls: DataFrame, models: DataFrame, order: int) -> DataFrame:
    """Replace each `url` with a `score` that is positive if it resembles the allowed URLs.

    The other columns form the grouping key. Witten-Bell smoothing interpolates each context's
    counts with the estimate for the next shorter context. `models` comes from `fit_models`, whose
    size limit makes it safe to broadcast.
    """
    ngram_counts = models.withColumnsRenamed(
        {verdict: f"{verdict}_count" for verdict in VERDICTS}
    )
    context_stats = models.groupBy("context").agg(
        *(F.sum(verdict).alias(f"{verdict}_total") for verdict in VERDICTS),
        *(count_if(col(verdict) > 0).alias(f"{verdict}_kinds") for verdict in VERDICTS),
    )
    uniform_priors = dict.fromkeys(VERDICTS, lit(1 / _ALPHABET_SIZE))
    symbols = _explode_characters(urls, order).withColumns(uniform_priors)
    for length in range(order + 1):
        symbols = (
            symbols.withColumn("context", _context(length))
            .join(broadcast(context_stats), "context", "left")
            .join(broadcast(ngram_counts), ["context", "symbol"], "left")
            .withColumns(
                {verdict: _interpolate_probability(verdict) for verdict in VERDICTS}
            )
            .select(*symbols.columns)
        )
    log_ratio = log(col(ALLOW) / col(BLOCK))
    return symbols.groupBy(*urls.drop("url").columns).agg(avg(log_ratio).alias("score"))


def _block_probability(holdout: DataFrame) -> Column:
    """Fit a logistic curve to `score`, assuming Gaussian classes with equal priors and variance."""
    moments = holdout.groupBy("verdict").agg(avg("score"), var_pop("score")).collect()
    means = {verdict: mean for verdict, mean, _ in moments}
    if len(means) < len(VERDICTS) or means[ALLOW] <= means[BLOCK]:
        return lit(None).cast("double")
    variance = max(sum(variance for _, _, variance in moments) / 2, _MIN_VARIANCE)
    slope = (means[ALLOW] - means[BLOCK]) / variance
    midpoint = (means[ALLOW] + means[BLOCK]) / 2
    return 1 / (1 + exp(slope * (col("score") - midpoint)))


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    block_above: float = 0.5,
    order: int = 4,
    min_count: int = 2,
    max_grams: int = 200_000,
) -> DataFrame:
    """Add the `host`, `path`, `rule`, `score`, `block_probability` and `verdict` of each `url`.

    The longest matching rule applies, with ties going to the first listed. Unmatched URLs are
    blocked if their probability exceeds `block_above`. The models are trained on 80% of the
    distinct rule-matched URLs, so duplicate rows have no effect, and calibrated on the rest. If
    that holdout set lacks a class or its allowed URLs do not score higher on average,
    probabilities are null and only rules can block a URL.

    A null URL is treated as empty. Its host and path are empty, as for any URL without `://`.
    Long URLs are not truncated, and empty input yields empty output. Other columns are preserved
    unless an output column has the same name.
    """
    if any(rule.verdict not in VERDICTS for rule in rules):
        raise ValueError(f"A rule's verdict is one of {VERDICTS}")
    # Exploded character rows carry only the URL's digest, keeping the cost linear in URL length.
    url = null_to_empty("url")
    key = unhex(sha2(null_to_empty("url"), 256))
    pages_with_rules = pages.withColumns(_parse_host_and_path(url)).withColumns(
        _match_longest_rule(rules)
    )
    is_labelled = isnotnull("verdict")
    is_holdout = pmod(xxhash64("key"), lit(_FOLDS)) == 0
    with interim_steps(pages.sparkSession) as materialize:
        urls = materialize(
            pages_with_rules.select(url.alias("url"), "verdict")
            .distinct()
            .withColumn("key", key)
        )
        models = materialize(
            fit_models(
                urls.filter(is_labelled & ~is_holdout), order, min_count, max_grams
            )
        )
        # URLs are small but expensive to score, so Spark would otherwise use too few tasks.
        n_partitions = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        scored = keep(score_urls(urls.repartition(n_partitions, "key"), models, order))
    probability = _block_probability(scored.filter(is_labelled & is_holdout))

    def build_verdict_columns(scored_url: Column) -> dict[str, Column]:
        prediction = when(scored_url["probability"] > block_above, BLOCK).otherwise(
            ALLOW
        )
        return {
            "score": scored_url["score"],
            "block_probability": scored_url["probability"],
            "verdict": coalesce("verdict", prediction),
        }

    return annotate(
        pages_with_rules,
        scored.withColumn("probability", probability),
        {"key": key},
        build_verdict_columns,
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its URL, using the site rules and the models trained on them."""
    return classify_urls(read_pages(spark, data_dir), SITE_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "score", "block_probability"
    )
