"""Document quality filters with adaptive thresholds per language and source.

Distributions differ between groups: German words are longer than English ones, and a programming
forum has more symbols than a newspaper. Each signal therefore gets a quantile sketch per language
and source, and a document fails if it is an outlier within its group (Tukey's fences). Unlike a
percentile cutoff, this rejects nothing from a group that has no outliers.

Only built-in Spark expressions are used. Metrics are computed once, during the scan; only the
metrics are materialized, sketched and joined to the thresholds.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorhouse.functions.columns import explode_mappings, let
from mirrorhouse.llm import sketches
from mirrorhouse.llm.corpus import (
    KEY,
    WORD,
    document_key,
    text_or_empty,
    unnest_row,
    nest_row,
)
from mirrorhouse.workspace import stage

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = "[#*$%&|<>]"

_QUARTILES = {"lower": 0.25, "median": 0.5, "upper": 0.75}
_LENGTH_COLUMN = "n_words"


@dataclass(frozen=True)
class Rule:
    """An outlier rule on a quality signal, defined as the ratio ``count / per`` of two metrics.

    ``least_spread`` is a lower bound on the interquartile range (IQR), which can be zero: in most
    groups, three quarters of the documents contain no symbols.
    """

    name: str
    count: str
    per: str
    least_spread: float
    two_sided: bool = False

    def signal(self) -> Column:
        return F.try_divide(self.count, self.per)


RULES = (
    Rule("word_length", "word_chars", "n_words", 0.5, two_sided=True),
    Rule("symbols", "n_symbols", "n_words", 0.02),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", 0.1),
    Rule("capitals", "n_capitals", "word_chars", 0.04),
    Rule("non_letters", "n_non_letters", "word_chars", 0.04),
)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    fence: float = 3.0,
    min_documents: int = 50,
) -> DataFrame:
    """Return the quality metrics, ``failed_rules`` and ``kept`` flag for each row.

    A document is kept unless ``base_failed`` is true or a signal is more than ``fence`` IQRs
    outside its group's quartiles. See ``fit_thresholds`` for ``min_documents``.

    Null or empty text has no words and fails the base rules; long texts are not truncated. A null
    language or source forms a regular group, and ``doc_id`` is passed through. A value exactly on
    a threshold passes. Duplicate rows are counted and returned individually. Empty input produces
    empty output. Other columns are not read.
    """
    metrics_df = stage(compute_quality_metrics(docs))
    thresholds_df = fit_thresholds(
        stage(sketch_signals(metrics_df, rules)), min_documents
    )
    # Once staged, the thresholds have a known size, so Spark broadcasts them only if it is small.
    return apply_thresholds(metrics_df, stage(thresholds_df), rules, fence)


def drop_low_quality(docs: DataFrame, **options) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, preserving duplicates and all columns."""
    passing_keys_df = (
        evaluate_quality(docs, **options).filter("kept").select(*KEY, _group())
    )
    return unnest_row(
        nest_row(docs, _group()).join(passing_keys_df, [*KEY, "group"], "left_semi")
    )


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Compute the metrics used by the quality rules and apply the two fixed base rules.

    ``base_failed`` flags texts that are too short to evaluate or too repetitive.
    """
    passthrough_cols = ["doc_id", "lang", "source"]
    text = text_or_empty()
    words = F.col("words")
    lines = F.col("lines")
    joined = F.col("joined")
    tokenized_df = docs.select(
        *document_key(),
        *passthrough_cols,
        F.regexp_extract_all(text, F.lit(WORD), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
    )
    metrics_df = tokenized_df.withColumn("joined", F.array_join(words, "")).select(
        *KEY,
        *passthrough_cols,
        *(
            count.cast("bigint").alias(name)
            for name, count in {
                "n_words": F.size(words),
                "word_chars": F.length(joined),
                "n_symbols": F.regexp_count(joined, F.lit(SYMBOLS)),
                "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
                "n_repeat_words": let(words, _count_repeated_words),
                "n_lines": F.size(lines),
                "n_capitals": F.regexp_count(joined, F.lit(r"\p{Lu}")),
                "n_non_letters": F.regexp_count(joined, F.lit(r"[^\p{L}\p{M}]")),
            }.items()
        ),
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return metrics_df.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once."""

    def build_ngram(start: Column) -> Column:
        return F.concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WINDOW))
        )

    def count_covered(ngrams: Column) -> Column:
        # Most texts have no repeats, and checking with a hash set is cheaper than sorting.
        all_unique = F.size(F.array_distinct(ngrams)) == F.size(ngrams)
        return F.when(all_unique, 0).otherwise(
            let(_repeated_starts(ngrams), _count_covered_words)
        )

    ngrams = F.transform(
        F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW), build_ngram
    )
    return F.when(F.size(words) > REPEAT_WINDOW, let(ngrams, count_covered)).otherwise(
        0
    )


def _repeated_starts(ngrams: Column) -> Column:
    """Return the start positions of duplicate n-grams in ascending order."""

    def keep_duplicates(sorted_ngrams: Column) -> Column:
        return F.filter(
            sorted_ngrams,
            lambda item, i: (item.window == F.get(sorted_ngrams, i - 1).window)
            | (item.window == F.get(sorted_ngrams, i + 1).window),
        )

    indexed = F.transform(
        ngrams, lambda ngram, i: F.struct(ngram.alias("window"), i.alias("at"))
    )
    return F.sort_array(let(F.sort_array(indexed), keep_duplicates).getField("at"))


def _count_covered_words(starts: Column) -> Column:
    new_word_counts = F.transform(
        starts,
        lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)),
    )
    return F.aggregate(new_word_counts, F.lit(0), lambda acc, words: acc + words)


def sketch_signals(metrics_df: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Build a sketch per language, source and signal from documents that pass the base rules.

    Save the result to evaluate later data: ``fit_thresholds`` accepts any union of these sketches.
    """
    signals = {_LENGTH_COLUMN: F.col(_LENGTH_COLUMN).cast("double")} | {
        r.name: r.signal() for r in rules
    }
    exploded = explode_mappings(
        *({"signal": F.lit(name), "value": value} for name, value in signals.items())
    )
    values_df = metrics_df.filter(~F.col("base_failed")).select(
        "lang", "source", exploded
    )
    return sketches.build_sketches(values_df, ["lang", "source", "signal"], "value")


def fit_thresholds(sketches_df: DataFrame, min_documents: int = 50) -> DataFrame:
    """Return a map from signal to ``quartiles`` for each language and source ``group``.

    A group with fewer than ``min_documents`` falls back to its language's merged sketches. If the
    language also has too few, it falls back to the whole corpus, regardless of size. Every group
    therefore gets thresholds, but a rare language is evaluated against the other languages.
    """

    def compute_quartiles(
        df: DataFrame, key: str, output_col: str, min_count: int
    ) -> DataFrame:
        keys = [key, "signal"]
        stats_df = sketches.estimate_quantiles(
            sketches.merge_sketches(df, keys), keys, _QUARTILES
        )
        entries = F.collect_list(F.struct("signal", F.struct(*_QUARTILES)))
        eligible_df = stats_df.filter(F.col("n") >= min_count)
        return eligible_df.groupBy(key).agg(
            F.map_from_entries(entries).alias(output_col)
        )

    keyed_df = sketches_df.withColumns(
        {"group": _group(), "language": F.struct("lang")}
    )
    overall_df = compute_quartiles(
        sketches_df.withColumn("corpus", F.lit(True)), "corpus", "overall", min_count=1
    )
    return (
        keyed_df.select("group", "language")
        .distinct()
        .join(
            compute_quartiles(keyed_df, "group", "own", min_documents), "group", "left"
        )
        .join(
            compute_quartiles(keyed_df, "language", "pooled", min_documents),
            "language",
            "left",
        )
        .crossJoin(F.broadcast(overall_df))
        .select("group", F.coalesce("own", "pooled", "overall").alias("quartiles"))
    )


def apply_thresholds(
    metrics_df: DataFrame,
    thresholds_df: DataFrame,
    rules: Sequence[Rule] = RULES,
    fence: float = 3.0,
) -> DataFrame:
    """Join each document to its group's thresholds and add ``failed_rules`` and ``kept``."""
    quartiles = F.col("quartiles")
    # Ratios are noisier in short texts, so widen the fences below the group's median length.
    iqr_factor = fence * F.sqrt(
        F.greatest(
            F.try_divide(quartiles[_LENGTH_COLUMN].median, _LENGTH_COLUMN), F.lit(1)
        )
    )

    def check_rule(rule: Rule) -> Column:
        lower = quartiles[rule.name]["lower"]
        upper = quartiles[rule.name]["upper"]
        margin = iqr_factor * F.greatest(upper - lower, F.lit(rule.least_spread))
        too_low = (rule.signal() < lower - margin) & F.lit(rule.two_sided)
        return F.when(too_low | (rule.signal() > upper + margin), rule.name)

    failed_rules = F.array_compact(F.array(*map(check_rule, rules))).cast(
        "array<string>"
    )
    return (
        metrics_df.select("*", _group())
        .join(thresholds_df, "group", "left")
        .select(*metrics_df.columns, failed_rules.alias("failed_rules"))
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
    )


def _group() -> Column:
    """Build a null-safe join key from language and source; nulls compare equal inside a struct."""
    return F.struct("lang", "source").alias("group")
