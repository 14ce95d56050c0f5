"""Document quality rules with adaptive limits per language and source, using only built-in Spark functions.

Metrics are computed in a single scan. KLL sketches summarise each signal per language and source, and are merged
per language. The limits are Tukey's fences around the quartiles, so only outliers are dropped: a clean source keeps
all its documents, whereas a percentile cutoff would always drop a fixed fraction.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.skew import skew_join
from martwright.session import materialize

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW_WORDS = 5

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"


class Signal(NamedTuple):
    """A quality signal defined as a ratio of two counts.

    `least_spread` is a floor on the interquartile range (IQR), for groups where most documents have similar values.
    """

    name: str
    part: str
    whole: str
    least_spread: float
    can_be_too_low: bool = False

    def value(self) -> Column:
        return F.round(F.col(self.part) / F.greatest(self.whole, F.lit(1)), 3)


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", 0.6, can_be_too_low=True),
    Signal("symbols", "n_symbols", "n_words", 0.04),
    Signal("capitals", "n_capitals", "word_chars", 0.06),
    Signal("duplicate_lines", "n_dup_lines", "n_lines", 0.1),
    Signal("repeated_words", "n_repeat_words", "n_words", 0.06),
)


def compute_metrics(docs: DataFrame, key_col: str = "doc_id") -> DataFrame:
    """Return each row's `key_col`, `lang`, `source`, the counts used by the signals, and a `base_failed` flag.

    `n_dup_lines` counts non-blank lines that duplicate an earlier line. `n_repeat_words` counts words in five-word
    windows that occur more than once. Null text is treated as empty, so its counts are zero and it fails the base rules.
    """
    text = F.coalesce("text", F.lit(""))
    tokenised = docs.select(
        key_col,
        "lang",
        "source",
        F.regexp_extract_all(text, F.lit(_WORD), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD)).alias("lines"),
        F.regexp_count(text, F.lit(_SYMBOL)).alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).alias("n_capitals"),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.col("n_symbols"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _evaluate_once(
            _evaluate_once(F.col("words"), _window_hashes),
            _count_words_in_repeated_windows,
        ),
        "n_lines": F.size("lines"),
        "n_capitals": F.col("n_capitals"),
    }
    metrics = tokenised.select(
        key_col,
        "lang",
        "source",
        *[n.cast("long").alias(name) for name, n in counts.items()]
    )
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    return metrics.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive
    )


def build_sketches(metrics: DataFrame, sketch_size: int = 4096) -> DataFrame:
    """Build a KLL sketch of each signal per language and source, over the documents that pass the base rules."""
    sketches = [
        F.kll_sketch_agg_double(signal.value(), sketch_size).alias(signal.name)
        for signal in SIGNALS
    ]
    return (
        metrics.where(~F.col("base_failed"))
        .groupBy("lang", "source")
        .agg(F.count("*").alias("n_docs"), *sketches)
    )


def compute_limits(
    sketches: DataFrame, iqr_multiplier: float = 3.0, prior_docs: int = 50
) -> DataFrame:
    """Compute the `low` and `high` limits of each signal per language and source.

    `sketches` may be a union of sketches from many batches. Limits lie `iqr_multiplier` times the IQR beyond the
    quartiles. Each source's quartiles are shrunk towards its language's, which act as a prior with the weight of
    `prior_docs` documents, so that a few low-quality documents cannot determine their own limits.
    """
    source_quartiles = _compute_quartiles(sketches, "lang", "source").withColumn(
        "language", F.struct("lang")
    )
    lang_priors = _compute_quartiles(sketches, "lang").select(
        F.struct("lang").alias("language"),
        F.struct(*[signal.name for signal in SIGNALS]).alias("prior"),
    )
    weight = F.col("n_docs") / (F.col("n_docs") + prior_docs)

    def compute_fences(signal: Signal) -> Column:
        observed = F.col(signal.name)
        prior = F.col("prior")[signal.name]
        q1, q3 = (
            weight * observed[index] + (1 - weight) * prior[index] for index in (0, 1)
        )
        margin = iqr_multiplier * F.greatest(q3 - q1, F.lit(signal.least_spread))
        low = q1 - margin if signal.can_be_too_low else F.lit(0.0)
        return F.struct(
            F.round(low, 3).alias("low"), F.round(q3 + margin, 3).alias("high")
        ).alias(signal.name)

    return source_quartiles.join(lang_priors, "language").select(
        "lang", "source", *map(compute_fences, SIGNALS)
    )


def apply_limits(metrics: DataFrame, group_limits: DataFrame) -> DataFrame:
    """Add the `out_of_range` signal names and a `kept` flag. Groups without limits use only the base rules."""
    group_key = F.struct("lang", "source").alias("group")
    limits_by_group = group_limits.select(
        group_key, F.struct(*[signal.name for signal in SIGNALS]).alias("limits")
    )
    joined = skew_join(metrics.select("*", group_key), limits_by_group, ["group"])

    def name_if_out_of_range(signal: Signal) -> Column:
        limits = F.col("limits")[signal.name]
        return F.when(
            ~signal.value().between(limits["low"], limits["high"]), F.lit(signal.name)
        )

    out_of_range = F.array_compact(F.array(*map(name_if_out_of_range, SIGNALS)))
    evaluated = joined.select(*metrics.columns, out_of_range.alias("out_of_range"))
    return evaluated.withColumn(
        "kept", ~F.col("base_failed") & (F.size("out_of_range") == 0)
    )


def evaluate_quality(
    docs: DataFrame, iqr_multiplier: float = 3.0, prior_docs: int = 50
) -> DataFrame:
    """Compute metrics for each row of `docs` and check them against the limits for its language and source.

    A null language or source forms its own group. Duplicate rows are counted and evaluated individually, limits are
    inclusive, empty input returns no rows, and columns not used by the metrics are ignored.
    """
    metrics = materialize(compute_metrics(docs))
    return apply_limits(
        metrics,
        materialize(
            compute_limits(
                materialize(build_sketches(metrics)), iqr_multiplier, prior_docs
            )
        ),
    )


def drop_outliers(docs: DataFrame, group_limits: DataFrame | None = None) -> DataFrame:
    """Return the rows that pass `evaluate_quality` with all their columns, including duplicates and rows without an id.

    Limits are computed from `docs` unless `group_limits` is given, e.g. cumulative limits over all batches. Metrics
    are computed without a shuffle, so text is shuffled only if the limits table is too large to broadcast.
    """
    if group_limits is None:
        group_limits = compute_limits(
            materialize(build_sketches(materialize(compute_metrics(docs))))
        )
    rows = docs.select(F.struct("*").alias("row"), "lang", "source", "text")
    evaluated = apply_limits(compute_metrics(rows, "row"), materialize(group_limits))
    # Avoid a filter: predicate pushdown would move it below the metrics and re-split the text for each count it uses.
    return evaluated.select(F.inline(F.when(F.col("kept"), F.array("row"))))


def _compute_quartiles(sketches: DataFrame, *group_cols: str) -> DataFrame:
    ranks = F.array(F.lit(0.25), F.lit(0.75))
    quartile_cols = [
        F.kll_sketch_get_quantile_double(
            F.kll_merge_agg_double(signal.name), ranks
        ).alias(signal.name)
        for signal in SIGNALS
    ]
    return sketches.groupBy(*group_cols).agg(
        F.sum("n_docs").alias("n_docs"), *quartile_cols
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Referenced inside a lambda, it would be recomputed per element."""
    return F.transform(F.array(value), func)[0]


def _window_hashes(words: Column) -> Column:
    start_words = F.slice(
        words, 1, F.greatest(F.size(words) - WINDOW_WORDS + 1, F.lit(0))
    )
    return F.transform(
        start_words,
        lambda word, i: F.xxhash64(
            word, *[words[i + k] for k in range(1, WINDOW_WORDS)]
        ),
    )


def _count_words_in_repeated_windows(hashes: Column) -> Column:
    """Count the words covered by repeated windows.

    Sorting by hash makes duplicates adjacent. Each repeated window then adds only the words that do not overlap the
    previous repeated window in the text.
    """

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["hash"].isin(
                F.get(sorted_windows, i - 1)["hash"],
                F.get(sorted_windows, i + 1)["hash"],
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(WINDOW_WORDS)),
        )
        return F.aggregate(increments, F.lit(0), lambda total, words: total + words)

    windows = F.sort_array(
        F.transform(
            hashes, lambda value, i: F.struct(value.alias("hash"), i.alias("start"))
        )
    )
    has_repeats = F.size(F.array_distinct(hashes)) < F.size(hashes)
    return F.when(
        has_repeats,
        _evaluate_once(
            _evaluate_once(windows, find_repeated_starts), count_covered_words
        ),
    ).otherwise(0)
