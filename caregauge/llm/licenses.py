"""License detection with prioritized signature rules, using only built-in DataFrame functions.

Text is normalized to lowercase words separated by single spaces. Each rule has a keyword, and its regex is
evaluated only on texts that contain that word. Overlapping detections are then resolved within each document.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caregauge.llm.license_rules import RULES, LicenseRule, rules_to_json

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_RULE_TYPE = "array<struct<priority: int, label: string, keyword: string, pattern: string, confidence: double>>"
_DOCUMENT_KEY = ("doc_id", "version")


def scan_licenses(docs: DataFrame, rules: Sequence[LicenseRule] = RULES) -> DataFrame:
    """Detect licenses and return ``doc_id``, ``n_words``, ``detections``, ``labels`` and ``score`` per input row.

    Each detection has a zero-based ``first_word`` and ``last_word``, its rule's ``priority`` (the index in
    ``rules``; lower wins), ``label`` and ``confidence``, and a ``suppressed`` flag. A detection is suppressed if
    it is contained in another, with ties broken by priority, or if it overlaps a higher-priority neighbour.
    ``labels`` holds the sorted labels of the unsuppressed detections, and ``score`` is their maximum confidence.

    Null or empty text yields no words, no detections and a score of 0. Duplicate rows yield duplicate results.
    Only counts and matches are shuffled, never text, and the cost is linear in the number of matches per text.
    """
    detections = _flag_suppressed_detections(
        _with_word_positions(_find_rule_matches(docs, rules))
    )
    fields = (
        "first_word",
        "last_word",
        "priority",
        "label",
        "confidence",
        "suppressed",
    )
    is_unsuppressed = ~F.col("suppressed")
    doc_results = detections.groupBy(*_DOCUMENT_KEY, "n_words", "copies").agg(
        F.sort_array(
            F.collect_list(F.when(F.col("first_word").isNotNull(), F.struct(*fields)))
        ).alias("detections"),
        F.sort_array(F.collect_set(F.when(is_unsuppressed, F.col("label")))).alias(
            "labels"
        ),
        F.coalesce(
            F.max(F.when(is_unsuppressed, F.col("confidence"))), F.lit(0.0)
        ).alias("score"),
    )
    return doc_results.withColumn(
        "copies", F.explode(F.sequence(F.lit(1), "copies"))
    ).drop("version", "copies")


def _count_spaces(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))


def _find_rule_matches(docs: DataFrame, rules: Sequence[LicenseRule]) -> DataFrame:
    """Return one row per match, with the number of spaces inside it and since the rule's previous match.

    A document without matches gets a single row with null match columns.
    """
    # Apart from A-Z, only these two letters lowercase to ASCII. Other letters cannot affect a rule.
    text = F.lower(
        F.regexp_replace(F.coalesce("text", F.lit("")), "[\u0130\u212a]", "ı")
    )
    words = F.explode(F.array(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)))
    tokenized = docs.select(
        "doc_id", F.xxhash64("text").alias("version"), words.alias("words")
    )
    keywords = F.array_intersect(
        "words", F.split(F.lit(" ".join(sorted({rule.keyword for rule in rules}))), " ")
    )
    # Use a generator so Spark evaluates these columns once instead of once per rule that references them.
    precomputed_cols = F.inline(
        F.array(
            F.struct(
                keywords.alias("keywords"), F.array_join("words", " ").alias("line")
            )
        )
    )
    normalized = tokenized.select(
        *_DOCUMENT_KEY,
        F.size("words").cast("bigint").alias("n_words"),
        precomputed_cols,
    )

    def extract_matches(rule: Column) -> Column:
        matched_texts = F.regexp_extract_all("line", rule["pattern"], 0)
        return F.transform(
            F.zip_with(
                matched_texts,
                F.split("line", rule["pattern"]),
                lambda match, gap: F.array(match, gap),
            ),
            lambda pair, match_index: F.struct(
                *(
                    rule[name].alias(name)
                    for name in ("priority", "label", "confidence")
                ),
                match_index.alias("turn"),
                _count_spaces(pair[0]).alias("inside"),
                _count_spaces(pair[1]).alias("since"),
            ),
        )

    matching_rules = F.filter(
        F.from_json(F.lit(rules_to_json(rules)), _RULE_TYPE),
        lambda rule: F.array_contains("keywords", rule["keyword"])
        & F.regexp_like("line", rule["pattern"]),
    )
    matches = F.filter(
        F.flatten(F.transform(matching_rules, extract_matches)),
        lambda match: match["inside"].isNotNull(),
    )
    match_rows = normalized.select(
        *_DOCUMENT_KEY,
        "n_words",
        F.inline_outer(F.when(F.size("keywords") > 0, matches)),
    )
    return match_rows.groupBy(match_rows.columns).agg(F.count("*").alias("copies"))


def _with_word_positions(matches: DataFrame) -> DataFrame:
    """Convert space counts to word positions using a running sum over each rule's matches."""
    rule_window = Window.partitionBy(*_DOCUMENT_KEY, "priority").orderBy("turn")
    last_word = F.sum(F.col("since") + F.col("inside")).over(rule_window)
    with_last_word = matches.repartition(*_DOCUMENT_KEY).withColumn(
        "last_word", last_word
    )
    return with_last_word.withColumn("first_word", F.col("last_word") - F.col("inside"))


def _flag_suppressed_detections(detections: DataFrame) -> DataFrame:
    """Add the ``suppressed`` flag.

    Sorted by start position, longest first, a detection is contained if a preceding one ends at or after its end.
    """
    start = F.col("first_word")
    end = F.col("last_word")
    priority = F.col("priority")
    preceding_window = Window.partitionBy(*_DOCUMENT_KEY).rowsBetween(
        Window.unboundedPreceding, -1
    )
    asc_window = preceding_window.orderBy(start, end.desc(), priority)
    desc_window = preceding_window.orderBy(start.desc())
    flagged = detections.withColumn(
        "contained", F.coalesce(F.max(end).over(asc_window) >= end, F.lit(False))
    )
    uncontained_span = F.when(~F.col("contained"), F.struct(start, end, priority))
    prev_span, next_span = (
        F.last(uncontained_span, ignorenulls=True).over(window)
        for window in (asc_window, desc_window)
    )
    overlaps_higher_priority = (
        (prev_span["last_word"] >= start) & (prev_span["priority"] < priority)
    ) | ((next_span["first_word"] <= end) & (next_span["priority"] < priority))
    return flagged.withColumn(
        "suppressed",
        F.col("contained") | F.coalesce(overlaps_higher_priority, F.lit(False)),
    )
