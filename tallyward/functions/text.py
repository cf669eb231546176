"""Text tokenization and normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyward.functions.columns import ColumnOrName, as_column, let


def terms(text: ColumnOrName) -> Column:
    """Tokenize text into lowercase Unicode alphanumeric terms, preserving order."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def normalize_text(text: ColumnOrName) -> Column:
    """Normalize case, punctuation and whitespace by joining the text's terms with single spaces."""
    return F.array_join(terms(text), " ")


def term_counts(text: ColumnOrName) -> Column:
    """Return one `(term, term_count)` struct per distinct term, computed within the row to avoid a shuffle."""

    def run_length_encode(tokens: Column) -> Column:
        run_ends = F.filter(
            _sequence_from_one(F.size(tokens)),
            lambda n: ~tokens[n - 1].eqNullSafe(F.get(tokens, n)),
        )
        return let(
            run_ends,
            lambda ends: F.transform(
                ends,
                lambda end, i: F.struct(
                    tokens[end - 1].alias("term"),
                    (end - F.zeroifnull(F.get(ends, i - 1)))
                    .cast("bigint")
                    .alias("term_count"),
                ),
            ),
        )

    return let(F.sort_array(terms(text)), run_length_encode)


def normalize_name(name: ColumnOrName) -> Column:
    """Lowercase and trim a name, collapsing repeated spaces."""
    return F.trim(F.regexp_replace(F.lower(name), " +", " "))


def trigrams(text: ColumnOrName) -> Column:
    """Return the sorted, distinct character trigrams of a string."""
    text = as_column(text)
    substrings = F.transform(
        _sequence_from_one(F.length(text) - 2),
        lambda start: text.substr(start, F.lit(3)),
    )
    return F.sort_array(F.array_distinct(substrings))


def normalize_sql(statement: ColumnOrName) -> Column:
    """Lowercase a SQL statement, collapse whitespace and replace string and numeric literals with `?`."""
    without_strings = F.regexp_replace(F.lower(statement), r"(?:'[^']*+')++", "?")
    without_numbers = F.regexp_replace(
        without_strings, r"(?<![a-z0-9_])[0-9]++(?![a-z_])", "?"
    )
    return F.trim(F.regexp_replace(without_numbers, r"\s+", " "))


def _sequence_from_one(stop: Column) -> Column:
    """Return 1 through `stop`, or an empty array if `stop` is below 1, where `sequence` would count down."""
    return F.when(stop >= 1, F.sequence(F.lit(1), stop)).otherwise(
        F.array().cast("array<int>")
    )
