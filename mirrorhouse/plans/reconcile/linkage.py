"""Record linkage between two exports for rows with a missing key.

Rows matched by key serve as training data. They determine:

1. each column's canonical form, from its formatting differences (markup, numbers, timestamps);
2. the matching rules, from the sets of columns that agree after canonicalization;
3. each rule's confidence, from how often it finds the correct row when the key is ignored.

A row is linked by the strictest rule that finds a match. Each rule is an equi-join against an
aggregate of the other side, so candidate pairs are never enumerated, however many rows are similar.
Rows that match on every column are resolved first; looser rules apply only to the remaining rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorhouse.functions.columns import explode_mappings, quoted
from mirrorhouse.functions.text import canonical_number
from mirrorhouse.functions.times import parse_time
from mirrorhouse.operators.diff import LEFT_LABEL, RIGHT_LABEL, normalized
from mirrorhouse.operators.joins import lookup_join
from mirrorhouse.plans.reconcile.keyed import has_key, match_by_key, classify_mismatches
from mirrorhouse.plans.reconcile.tables import TextExports
from mirrorhouse.workspace import checkpoint

MatchRule = tuple[int, ...]
_ROW_KEY = ["is_left", "row_no"]


def link_keyless_rows(
    exports: TextExports, key: str, min_confidence: float = 0.5
) -> DataFrame:
    """Return a linkage result for each row with a missing key, on either side.

    ``status`` is 'linked', 'ambiguous' (several candidates match equally), 'uncertain' (the rule's
    ``confidence`` is too low) or 'unmatched'. A linked row has ``matched_row_no`` and the matched
    row's key, if any. ``matched_on`` lists the matching columns.
    """
    columns = [name for name in exports.columns if name != key]
    canonical_rows = checkpoint(_canonicalize_rows(exports, key, columns))
    rules = _learn_rules(canonical_rows, len(columns))
    matches = checkpoint(_match_rows(canonical_rows, rules))

    # Apply Laplace smoothing: a rule with no labeled matches gets a confidence of 0.5.
    labeled_matches = matches.filter(
        "key IS NOT NULL AND found_key IS NOT NULL AND is_unique"
    )
    precision = (F.count_if(F.col("key") == F.col("found_key")) + 1) / (
        F.count("*") + 2
    )
    rule_confidences = labeled_matches.groupBy("rule").agg(
        precision.alias("confidence")
    )
    keyless = lookup_join(
        matches.filter("key IS NULL"), rule_confidences, "rule", "left"
    )
    status = (
        F.when(F.isnull("rule"), "unmatched")
        .when(~F.col("is_unique"), "ambiguous")
        .when(F.col("confidence") < min_confidence, "uncertain")
        .otherwise("linked")
    )
    rule_columns = F.lit([[columns[index] for index in rule] for rule in rules])
    return keyless.fillna({"confidence": 0.5}).select(
        F.when(F.col("is_left"), LEFT_LABEL).otherwise(RIGHT_LABEL).alias("source"),
        "row_no",
        status.alias("status"),
        F.when(status == "linked", F.col("found_row_no")).alias("matched_row_no"),
        F.when(status == "linked", F.col("found_key")).alias(key),
        F.when(F.col("is_unique"), F.col("confidence")).alias("confidence"),
        F.get(rule_columns, "rule").alias("matched_on"),
    )


def _canonicalize_rows(
    exports: TextExports, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return each row's ``key`` and value ``hashes``, normalizing observed format differences."""
    observed_causes = {
        (row.column_name, row.cause)
        for row in classify_mismatches(exports, key).collect()
    }

    def canonicalize(name: str) -> Column:
        raw, parsed_values = F.col(quoted(name)), []
        if (name, "number_format") in observed_causes:
            parsed_values.append(canonical_number(raw))
        if (name, "time_format") in observed_causes:
            parsed_values.append(parse_time(raw).cast("string"))
        return F.coalesce(
            *parsed_values,
            normalized(quoted(name), (name, "markup") in observed_causes),
        )

    return exports.raw_rows().select(
        *_ROW_KEY,
        F.when(has_key(key), F.col(quoted(key))).alias("key"),
        F.array(*(F.xxhash64(canonicalize(name)) for name in columns)).alias("hashes"),
    )


def _learn_rules(df: DataFrame, width: int) -> list[MatchRule]:
    """Return the sets of columns on which key-matched pairs agree, strictest first.

    Rules covering all columns or all but one need no training example. Rules covering half the
    columns or fewer are always excluded. The number of rules is therefore bounded by the column
    count, not the row count.
    """
    left = F.col("left.hashes")
    right = F.col("right.hashes")
    matching_indices = F.filter(
        F.lit(list(range(width))), lambda index: left[index] == right[index]
    )
    pairs = match_by_key(df.filter("key IS NOT NULL"), "key").dropna()
    patterns = pairs.groupBy(matching_indices.alias("places")).count()
    observed = patterns.filter(2 * F.size("places") > width).collect()
    support = {
        tuple(i for i in range(width) if i != excluded): 0
        for excluded in range(-1, width)
    }
    support |= {tuple(indices): count for indices, count in observed}
    rules = [rule for rule in support if 2 * len(rule) > width]
    return sorted(rules, key=lambda rule: (-len(rule), -support[rule], rule))


def _match_rows(df: DataFrame, rules: Sequence[MatchRule]) -> DataFrame:
    """Annotate each row with its first matching ``rule`` and the other side's match, if any."""
    [exact_rule, *fallback_rules] = enumerate(rules)
    exact_matches = checkpoint(_find_first_rule_matches(df, [exact_rule]))
    unmatched = checkpoint(df.join(exact_matches, _ROW_KEY, "left_anti"))
    matches = (
        exact_matches.union(_find_first_rule_matches(unmatched, fallback_rules))
        if fallback_rules
        else exact_matches
    )
    keys = df.selectExpr(
        "NOT is_left AS is_left", "row_no AS found_row_no", "key AS found_key"
    )
    return df.drop("hashes").join(
        matches.join(keys, ["is_left", "found_row_no"]), _ROW_KEY, "left"
    )


def _find_first_rule_matches(
    df: DataFrame, numbered_rules: Sequence[tuple[int, MatchRule]]
) -> DataFrame:
    """Return rows with a match on the other side, each with its lowest matching ``rule``."""
    indices = {index for _, rule in numbered_rules for index in rule}
    hashes = {index: F.col("hashes")[index] for index in indices}
    signatures = [
        {
            "rule": F.lit(rule_id),
            "signature": F.xxhash64(F.lit(rule_id), *map(hashes.get, rule)),
        }
        for rule_id, rule in numbered_rules
    ]
    # Duplicates count as one candidate. Identify them by key, or by values if the key is missing.
    identity = F.when(F.isnull("key"), F.xxhash64("hashes")).otherwise(
        F.xxhash64("key")
    )
    row_signatures = df.select(
        *_ROW_KEY, identity.alias("identity"), explode_mappings(*signatures)
    )
    candidates = row_signatures.groupBy(
        "signature", (~F.col("is_left")).alias("is_left")
    ).agg(
        F.max("row_no").alias("found_row_no"),
        (F.min("identity") == F.max("identity")).alias("is_unique"),
    )
    matches_by_row = lookup_join(
        row_signatures, candidates, ["signature", "is_left"]
    ).groupBy(_ROW_KEY)
    first_match_aggs = [
        F.min_by(name, "rule").alias(name) for name in ("found_row_no", "is_unique")
    ]
    return matches_by_row.agg(F.min("rule").alias("rule"), *first_match_aggs)
