"""Text normalisation expressions."""

from pyspark.sql import Column, functions as F

# Tokens that delivered CSV files use for a missing value (the defaults of the
# pandas CSV reader that produced the deliveries), matched exactly.
NA_TOKENS = [
    "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None", "<NA>",
    "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]

# A maximal run of Unicode letters and decimal digits, or of anything else.
_RUNS = r"[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+"


def upper_case(col: Column) -> Column:
    """Upper-case without trimming, so ' ca' becomes ' CA'."""
    return F.upper(col)


def title_case(col: Column) -> Column:
    """Upper-case the first character of every run of letters and digits and
    lower-case the rest of the run; every other character is kept and ends a
    run.  'paid-up' becomes 'Paid-Up' (unlike ``initcap``, which splits only on
    white space).  NULL stays NULL and nothing is trimmed.  A letter whose other
    case is written with two characters stays, so doing this twice changes nothing."""
    def cased(run: Column) -> Column:
        first = F.substring(run, 1, 1)
        upper = F.upper(first)
        lower = F.replace(F.lower(F.substring(run, 2, 1 << 30)), F.lit("i\u0307"), F.lit("\u0130"))
        return F.concat(F.when(F.length(upper) == 1, upper).otherwise(first), lower)

    return F.array_join(F.transform(F.regexp_extract_all(col, F.lit(_RUNS), 0), cased), "")


def null_if_missing_token(col: Column) -> Column:
    """NULL for an empty field or an exact missing-value token, else the text."""
    return F.when((col == "") | col.isin(NA_TOKENS), F.lit(None).cast("string")).otherwise(col)
