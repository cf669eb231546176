"""Parse business questions by joining their n-grams to the vocabulary declared by the metric model.

No language model or grammar is used. Instead, every word must match the vocabulary: a question with
out-of-vocabulary words is flagged, so that a partial parse cannot return metrics for the wrong question.
"""

import calendar
from datetime import date, timedelta
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions.columns import case_when
from tallyward.functions.text import normalize_text
from tallyward.functions.times import Period
from tallyward.metrics.model import MetricModel
from tallyward.operators.joins import lookup
from tallyward.sources.tables import create_small_df
from tallyward.sources.workspace import materialize

# Keywords that trigger a document search, and keywords that mark the rest of a question as the search topic.
# A preposition on its own is ambiguous, because the text after it may name a metric instead.
DOCUMENT_CUES = (
    "why strategy brief briefs creative copy note notes context preferences".split()
)
TOPIC_MARKERS = "behind mention mentions mentioning pick".split()
TOPIC_PREPOSITIONS = "about regarding".split()
# Keywords that introduce a breakdown dimension, and keywords that select one of four sort orders.
BREAKDOWN_WORDS = "per by each which across and".split()
RANKING_WORDS = {
    "highest": ["highest", "most", "top"],
    "lowest": ["lowest", "least", "bottom"],
    "best": ["best", "well"],
    "worst": ["worst", "badly"],
}
# Phrases that filter breakdown groups by the sign of spend minus allocated budget.
BUDGET_CONDITIONS = {"over budget": 1, "under budget": -1}
# Words that do not affect the metric request.
STOP_WORDS = """
    a all an and are break breakdown by compare compared did do does down during fell for give had has have how in is
    list many me much of on our rose s show tell the total trend trended versus vs was we were what which""".split()

# Pacing defaults to active campaigns unless the question specifies a status.
PACING_METRIC = "m_budget_utilization_pct"
DEFAULT_STATUS = {PACING_METRIC: "Active"}

_PERIOD_PHRASE_YEARS = 10
_MODIFIER_KINDS = ("breakdown", "ranking", "budget")
_MATCH_SCHEMA = "struct<start int, end int, kind string, name string, value string>"


def build_period_phrases(today: date) -> dict[str, Period]:
    """Map supported date phrases to periods. A phrase without a year resolves to the latest period that has begun."""

    def build_month_range(first: date, count: int) -> Period:
        year, month = divmod(first.year * 12 + first.month - 2 + count, 12)
        return Period(
            first, min(today, Period.whole_month(date(year, month + 1, 1)).last)
        )

    yesterday = today - timedelta(1)
    monday = today - timedelta(today.weekday())
    phrases = {
        "today": Period(today, today),
        "yesterday": Period(yesterday, yesterday),
        "this week": Period(monday, today),
        "last week": Period(monday - timedelta(7), monday - timedelta(1)),
        **{
            f"last {days} days": Period.last_days(today, days)
            for days in (7, 14, 30, 60, 90)
        },
        **{
            f"last {months} months": Period.last_months(today, months)
            for months in (3, 6, 12, 24)
        },
        **dict.fromkeys(
            ["last two years", "over two years"], Period.last_months(today, 24)
        ),
    }
    to_date_builders = {
        "month": Period.month_to_date,
        "quarter": Period.quarter_to_date,
        "year": Period.year_to_date,
    }
    for unit, to_date in to_date_builders.items():
        phrases |= dict.fromkeys(
            [f"this {unit}", f"{unit} to date", f"{unit[0]}td"], to_date(today)
        )
        phrases[f"last {unit}"] = to_date(to_date(today).first - timedelta(1))

    month_ranges = {month.name: (month.value, 1) for month in calendar.Month}
    month_ranges |= {f"q{quarter + 1}": (3 * quarter + 1, 3) for quarter in range(4)}
    month_ranges |= {
        "spring": (3, 3),
        "summer": (6, 3),
        "autumn": (9, 3),
        "winter": (12, 3),
    }
    for year in range(today.year - _PERIOD_PHRASE_YEARS, today.year + 1):
        phrases[str(year)] = build_month_range(date(year, 1, 1), 12)
        for name, (month, length) in month_ranges.items():
            if (first := date(year, month, 1)) <= today:
                variants = [f"in {name}", f"{name} {year}", f"in {name} {year}"]
                phrases |= dict.fromkeys(variants, build_month_range(first, length))
                phrases |= dict.fromkeys(
                    [f"since {name}", f"since {name} {year}"], Period(first, today)
                )
    return phrases


def parse_questions(
    questions: DataFrame, model: MetricModel, clients: DataFrame, today: date
) -> DataFrame:
    """Parse each distinct `wording` into its `route`, entities, `topic` and `unresolved` words.

    `metrics`, `breakdowns` and `clients` are arrays of names. `periods` holds `(first, last)`, `segments` holds
    `(dimension, value)` including clients, `rankings` holds `(order, count)` and `budget_tests` holds the matched
    phrases. Overlaps are resolved by longest match, so "cost per click" is not parsed as "cost".

    Entities in the topic are extracted too. The topic may contain unknown words only if the question asks for
    documents. A segment in such a topic may or may not be intended as a metric filter, so metrics are returned
    both with and without it.
    """
    vocabulary = materialize(
        _build_vocabulary(model, clients, build_period_phrases(today))
    )
    max_ngram_size = vocabulary.agg(F.max(F.size(F.split("phrase", " ")))).first()[0]
    ngrams = (
        questions.withColumn("words", F.split("wording", " "))
        .withColumn("start", F.explode(F.sequence(F.lit(1), F.size("words"))))
        .withColumn(
            "end",
            F.explode(
                F.sequence(
                    "start",
                    F.least(F.size("words"), F.col("start") + max_ngram_size - 1),
                )
            ),
        )
        .withColumn(
            "phrase",
            F.array_join(
                F.slice("words", "start", F.col("end") - F.col("start") + 1), " "
            ),
        )
    )
    match_struct = F.when(
        F.isnotnull("kind"), F.struct("start", "end", "kind", "name", "value")
    )
    matched = (
        lookup(ngrams, vocabulary, ["phrase"])
        .groupBy("wording")
        .agg(F.collect_list(match_struct).alias("found"))
    )

    topic_start = F.coalesce(
        F.array_min(_filter_matches_by_kind("topic")["start"]), F.size("words") + 1
    )
    has_breakdown = F.size(_filter_matches_by_kind("breakdown")) > 0
    parse_end = F.when(
        F.size(_filter_matches_by_kind("cue")) > 0, topic_start - 1
    ).otherwise(F.size("words"))
    parsed = (
        matched.withColumns(
            {
                "words": F.split("wording", " "),
                "found": _remove_overlapping_matches(F.col("found")),
            }
        )
        .withColumns({"topic_start": topic_start, "last_to_read": parse_end})
        .withColumn(
            "found",
            F.filter(
                "found",
                lambda match: ~(
                    _is_in_search_topic(match) & match.kind.isin(*_MODIFIER_KINDS)
                ),
            ),
        )
        .withColumn(
            "found",
            F.filter(
                "found",
                lambda match: ~match.kind.isin(*_MODIFIER_KINDS) | has_breakdown,
            ),
        )
    )
    unmatched_words = F.filter(
        F.slice("words", 1, "last_to_read"),
        lambda _, index: ~F.exists(
            "found", lambda match: (index + 1).between(match.start, match.end)
        ),
    )
    metric_matches = F.when(
        F.size(_filter_matches_by_kind("metric")) > 0, _filter_matches_by_kind("metric")
    ).otherwise(_filter_matches_by_kind("budget"))
    # A metric in the search topic ("Which brief mentions spend?") only counts if the question also names a period.
    has_metric = F.exists(
        metric_matches,
        lambda match: ~_is_in_search_topic(match)
        | (F.size(_filter_matches_by_kind("period")) > 0),
    )
    route = (
        F.when(~has_metric, "DOCUMENTS")
        .when(F.size(unmatched_words) > 0, "UNRESOLVED")
        .when(F.exists("found", lambda match: match.kind.isin("cue", "topic")), "BOTH")
        .otherwise("METRICS")
    )
    default_period = Period.last_months(today, 12)
    periods = F.when(
        F.size(_filter_matches_by_kind("period")) > 0,
        _extract_name_value_pairs("period"),
    )
    periods = periods.otherwise(
        F.array(
            _name_value_struct(
                F.lit(str(default_period.first)), F.lit(str(default_period.last))
            )
        )
    )
    topic = F.array_join(
        F.slice("words", F.col("topic_start") + 1, F.size("words")), " "
    )
    segment_matches = _filter_matches_by_kind("segment")
    explicit_segments = F.filter(
        segment_matches, lambda match: ~_is_in_search_topic(match) | _is_client(match)
    )
    wildcard_segments = F.transform(
        F.array_except(segment_matches["name"], explicit_segments["name"]),
        lambda name: _name_value_struct(name, F.lit(None)),
    )
    segments = F.concat(_extract_name_value_pairs("segment"), wildcard_segments)
    return parsed.select(
        "wording",
        route.alias("route"),
        F.when(
            has_metric & (F.size(unmatched_words) > 0),
            F.array_join(unmatched_words, " "),
        ).alias("unresolved"),
        F.coalesce(F.nullif(topic, F.lit("")), "wording").alias("topic"),
        F.array_distinct(metric_matches["name"]).alias("metrics"),
        F.sort_array(
            F.array_distinct(_filter_matches_by_kind("breakdown")["name"])
        ).alias("breakdowns"),
        F.array_distinct(F.filter("found", _is_client)["value"]).alias("clients"),
        periods.cast("array<struct<first date, last date>>").alias("periods"),
        segments.cast("array<struct<dimension string, value string>>").alias(
            "segments"
        ),
        _extract_name_value_pairs("ranking")
        .cast("array<struct<order string, count int>>")
        .alias("rankings"),
        F.array_distinct(_filter_matches_by_kind("budget")["value"]).alias(
            "budget_tests"
        ),
    )


def build_metric_requests(questions: DataFrame, model: MetricModel) -> DataFrame:
    """Explode questions into one row per metric request: `(wording, metric, first, last, selection, breakdowns)`.

    Values of the same dimension produce separate requests, while values of different dimensions are combined, so
    a `selection` has at most one `(dimension, value)` per dimension. Each row also has a nullable `ranking` and
    `budget_test`.
    """
    df = questions.where(F.col("route").isin("METRICS", "BOTH")).withColumn(
        "metric", F.explode("metrics")
    )
    df = df.withColumn("ranking", F.explode_outer("rankings"))
    df = df.withColumn("budget_test", F.explode_outer("budget_tests")).select(
        "*", F.inline("periods")
    )
    dimensions = sorted(
        {
            "client_name",
            *(dimension.name for dimension in model.dimensions if dimension.values),
        }
    )
    for name in dimensions:
        df = df.withColumn(
            name,
            F.explode_outer(
                F.filter("segments", lambda segment: segment.dimension == name)["value"]
            ),
        )
    if "status" in dimensions:
        df = df.withColumn(
            "status", F.coalesce("status", case_when("metric", DEFAULT_STATUS))
        )
    segments = F.array(
        *(
            F.struct(F.lit(name).alias("dimension"), F.col(name).alias("value"))
            for name in dimensions
        )
    )
    selection = F.filter(segments, lambda segment: segment.value.isNotNull()).alias(
        "selection"
    )
    return df.select(
        "wording",
        "metric",
        "first",
        "last",
        selection,
        "breakdowns",
        "ranking",
        "budget_test",
    ).distinct()


def _build_vocabulary(
    model: MetricModel, clients: DataFrame, periods: dict[str, Period]
) -> DataFrame:
    """Build the `(phrase, kind, name, value)` lookup table. For periods, name and value hold the first and last day."""
    keywords = {
        "cue": DOCUMENT_CUES + TOPIC_MARKERS,
        "topic": TOPIC_MARKERS + TOPIC_PREPOSITIONS,
        "filler": STOP_WORDS,
    }
    entries = [
        (word, kind, None, None) for kind, words in keywords.items() for word in words
    ]
    entries += [
        (phrase, "period", str(period.first), str(period.last))
        for phrase, period in periods.items()
    ]
    for metric in model.public_metrics():
        if metric.synonyms:
            names = (metric.name.removeprefix("m_"), *metric.synonyms)
            entries += [
                (name + plural, "metric", metric.name, None)
                for name in names
                for plural in ("", "s")
            ]
    for dimension in model.dimensions:
        for name in (dimension.name, *dimension.synonyms):
            # A synonym such as "Q1" or "active" refers to a dimension value rather than a breakdown.
            if (
                name.title() not in dimension.values
                and f"in {name.lower()}" not in periods
            ):
                variants = [
                    f"{name}s",
                    *(
                        f"{word} {name}{plural}"
                        for word in BREAKDOWN_WORDS
                        for plural in ("", "s")
                    ),
                ]
                entries += [
                    (variant, "breakdown", dimension.name, None) for variant in variants
                ]
        entries += [
            (value, "segment", dimension.name, value) for value in dimension.values
        ]
    entries += [
        (phrase, "budget", PACING_METRIC, phrase) for phrase in BUDGET_CONDITIONS
    ]
    for order, words in RANKING_WORDS.items():
        entries += [(word, "ranking", order, None) for word in words]
        for word, count in product(words, map(str, range(1, 101))):
            entries += [
                (phrase, "ranking", order, count)
                for phrase in (f"{word} {count}", f"{count} {word}")
            ]
    base_vocabulary = create_small_df(
        clients.sparkSession,
        entries,
        "phrase string, kind string, name string, value string",
    )
    phrases = base_vocabulary.union(
        clients.select(
            "client_name", F.lit("segment"), F.lit("client_name"), "client_name"
        )
    )
    return (
        phrases.withColumn("phrase", normalize_text("phrase"))
        .where(F.col("phrase") != "")
        .distinct()
    )


def _filter_matches_by_kind(kind: str) -> Column:
    return F.filter("found", lambda match: match.kind == kind)


def _name_value_struct(name: Column, value: Column) -> Column:
    return F.struct(name.alias("name"), value.alias("value"))


def _extract_name_value_pairs(kind: str) -> Column:
    return F.array_distinct(
        F.transform(
            _filter_matches_by_kind(kind),
            lambda match: _name_value_struct(match["name"], match.value),
        )
    )


def _is_in_search_topic(match: Column) -> Column:
    return match.start > F.col("last_to_read")


def _is_client(match: Column) -> Column:
    return (match.kind == "segment") & (match["name"] == "client_name")


def _remove_overlapping_matches(matches: Column) -> Column:
    """Resolve overlaps by leftmost-longest match, keeping all matches that share the same span."""

    def append_unless_overlapping(acc: Column, match: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        overlaps = (match.start <= last.end) & (
            (match.start != last.start) | (match.end != last.end)
        )
        return F.when(overlaps, acc).otherwise(F.array_append(acc, match))

    def compare(left: Column, right: Column) -> Column:
        return F.when(left.start == right.start, right.end - left.end).otherwise(
            left.start - right.start
        )

    return F.aggregate(
        F.array_sort(matches, compare),
        F.array().cast(f"array<{_MATCH_SCHEMA}>"),
        append_unless_overlapping,
    )
