"""Date inference for week headers exported in an unknown locale.

A header such as '08.03.2015' is ambiguous on its own, but a sheet's headers are seven days apart
when parsed with the correct order of day, month and year. Each distinct header is parsed in every
field order, and the best-scoring order is selected per sheet and format style. If a header then has
no adjacent week but would have one in another order, its fields are treated as transposed. Each
window partition covers at most one sheet's header row.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesloom.functions.dates import serial_date
from salesloom.operators.joins import join_lookup
from salesloom.operators.week_dates import week_headers
from salesloom.sources.storage import materialize

# Month name prefixes in English, French, German, Dutch, Spanish, Italian, Portuguese and the
# Scandinavian languages, in calendar order.
_MONTH_NAMES = (
    "jan|jän|ene|gen",
    "feb|fév|fev",
    "mar|mär|mrz|maa|mrt",
    "apr|avr|abr",
    "may|mai|mei|mag|maj",
    "jun|juin|giu",
    "jul|juil|lug",
    "aug|aoû|aou|ago",
    "sep|set",
    "oct|okt|ott|out",
    "nov",
    "dec|déc|dez|dic|des",
)

# The digit zero in full-width, Arabic-Indic, Persian, Devanagari and Thai numerals.
_NON_ASCII_ZEROS = "０٠۰०๐"
_NON_ASCII_DIGITS = "".join(
    chr(ord(zero) + digit) for zero in _NON_ASCII_ZEROS for digit in range(10)
)

_TIME_OF_DAY_PATTERN = (
    r"t?[0-9]{1,2}:[0-9]{2}(:[0-9]{2}([.,][0-9]+)?)?(z| ?[+-][0-9]{2}:?[0-9]{2})?"
)
_ISO_WEEK_PATTERN = r"\A\s*[0-9]{4}-?w[0-9]{2}(-[1-7])?\s*\z"

# Thai locales count years in the Buddhist era.
_BUDDHIST_ERA_FROM = 2400
_BUDDHIST_ERA_OFFSET = 543

# Indices of year, month and day among a header's three numbers. Earlier orders win ties.
_DATE_ORDERS = {
    "month_first": (2, 0, 1),
    "day_first": (2, 1, 0),
    "year_first": (0, 1, 2),
}


def guess_week_dates(
    headers_df: DataFrame, week_starts_on: str = "Sunday"
) -> DataFrame:
    """Infer the most likely date for each row of `week_headers` and record its `date_source`.

    - 'listed': the date matches `listed_date`, which was parsed with the sheet's listed format;
    - 'guessed': the header was parsed in its inferred `field_order`, or is unambiguous.

    Other headers keep a null date, so dates do not depend on column order. If such a header
    contains a number ('wk 17', '31.02.2015') and falls in a gap in the weekly sequence, `gap_date`
    suggests the missing week for manual correction. `week_starts_on` is only a tie-breaker.
    """
    materialized_df = materialize(headers_df, "week-headers")
    candidates_df = join_lookup(
        materialized_df,
        _parse_date_candidates(materialized_df.select("week_raw").distinct()),
        ["week_raw"],
    )
    inferred_df = _with_selected_candidate(
        _with_ranked_candidates(candidates_df, week_starts_on)
    )
    return inferred_df.withColumn("gap_date", _interpolate_week_date()).selectExpr(
        "file_id",
        "column_no",
        "week_raw",
        "numeric_cells",
        "if(needs_order, choice.name, NULL) AS field_order",
        "week_start_date AS listed_date",
        "guess AS week_start_date",
        """CASE WHEN guess = week_start_date THEN 'listed'
                WHEN guess IS NOT NULL THEN 'guessed' END AS date_source""",
        "if(guess IS NULL, gap_date, NULL) AS gap_date",
    )


def guessed_headers(dated_sheets_df: DataFrame) -> DataFrame:
    """Materialize the week headers whose date was inferred, not parsed with a listed format."""
    inferred_df = guess_week_dates(week_headers(dated_sheets_df))
    return materialize(inferred_df.filter("date_source = 'guessed'"), "guessed-headers")


def with_guessed_dates(dated_sheets_df: DataFrame, inferred_df: DataFrame) -> DataFrame:
    """Merge the dates from `guessed_headers` into `week_dates` and flag them in `week_guessed`."""
    dates_by_file_df = inferred_df.groupBy("file_id").agg(
        F.expr(
            "map_from_entries(collect_list((column_no - 1, week_start_date))) AS guesses"
        )
    )
    build_transform_sql = "transform(week_dates, (listed, position) -> {})".format
    columns = {
        "week_dates": F.expr(
            build_transform_sql("coalesce(guesses[position], listed)")
        ),
        "week_guessed": F.expr(build_transform_sql("guesses[position] IS NOT NULL")),
    }
    joined_df = join_lookup(dated_sheets_df, dates_by_file_df, ["file_id"], "left")
    return joined_df.withColumns(columns).drop("guesses")


def _parse_date_candidates(headers_df: DataFrame) -> DataFrame:
    """Parse each header in every field order. Unambiguous formats give the same date in each."""
    unaccented = F.regexp_replace(F.lower("week_raw"), r"\p{M}", "")
    normalised = F.translate(
        unaccented, _NON_ASCII_DIGITS, "0123456789" * len(_NON_ASCII_ZEROS)
    )
    # Match the last month prefix, because an earlier 'mar' may mean Tuesday (mardi, martes).
    month_pattern = rf"(?s).*(?<!\p{{L}})({'|'.join(_MONTH_NAMES)})"
    month_numbers = (
        F.when(F.col("month_word").rlike(rf"\A({prefixes})\z"), str(number))
        for number, prefixes in enumerate(_MONTH_NAMES, start=1)
    )
    tokens_df = (
        headers_df.withColumn(
            "text", F.regexp_replace(normalised, _TIME_OF_DAY_PATTERN, " ")
        )
        .withColumn("numbers", F.regexp_extract_all("text", F.lit("[0-9]+"), 0))
        .withColumn("month_word", F.regexp_extract("text", month_pattern, 1))
        .withColumn("named_month", F.coalesce(*month_numbers))
    )
    date_from_serial = serial_date(
        F.regexp_extract("text", r"\A\s*([0-9]{5})(\.[0-9]+)?\s*\z", 1)
    )
    full_year_first = F.expr("if(length(get(numbers, 0)) = 4, year_first, NULL)")
    parsed_df = tokens_df.withColumns(
        {
            order: _parse_date_in_order(*indices)
            for order, indices in _DATE_ORDERS.items()
        }
    )
    return parsed_df.withColumn(
        "plain", F.coalesce(date_from_serial, _parse_iso_week_date(), full_year_first)
    ).select(
        "week_raw",
        F.regexp_replace(F.trim("text"), r"[\p{L}0-9]+", "x").alias("style"),
        (F.size("numbers") > 0).alias("has_number"),
        F.isnull("plain").alias("needs_order"),
        *(F.coalesce("plain", order).alias(order) for order in _DATE_ORDERS),
    )


def _parse_date_in_order(year_index: int, month_index: int, day_index: int) -> Column:
    """Parse the header as a date with its year, month and day at the given indices."""
    compact_pattern = "(....)(..)(..)" if year_index == 0 else "(..)(..)(....)"
    parts = F.expr(
        f"""CASE WHEN size(numbers) = 3 THEN numbers
                 WHEN size(numbers) = 2 AND named_month IS NOT NULL
                     THEN array_insert(numbers, {month_index + 1}, named_month)
                 WHEN size(numbers) = 1 AND length(numbers[0]) = 8
                     THEN split(regexp_replace(numbers[0], '{compact_pattern}', '$1 $2 $3'), ' ') END"""
    )
    year_text, month, day = (
        F.get(parts, index) for index in (year_index, month_index, day_index)
    )
    year_number = year_text.try_cast("int")
    year = (
        F.when(F.length(year_text) == 2, year_number + 2000)
        .when(F.length(year_text) != 4, None)
        .when(year_number >= _BUDDHIST_ERA_FROM, year_number - _BUDDHIST_ERA_OFFSET)
        .otherwise(year_number)
    )
    return F.concat(year, F.lit("-"), month, F.lit("-"), day).try_cast("date")


def _parse_iso_week_date() -> Column:
    """Parse an ISO week date such as '2015-W09-7', defaulting to Monday for '2015-W09'."""
    date = F.expr(
        """date_add(trunc(make_date(int(numbers[0]), 1, 4), 'week'),
                    7 * (int(numbers[1]) - 1) + coalesce(int(get(numbers, 2)), 1) - 1)"""
    )
    is_valid_week = F.weekofyear(date) == F.expr("int(numbers[1])")
    return F.when(F.col("text").rlike(_ISO_WEEK_PATTERN), F.when(is_valid_week, date))


def _with_ranked_candidates(read: DataFrame, week_starts_on: str) -> DataFrame:
    """Add `ranked`: each header's valid candidate dates, best field order for its style first.

    Orders are ranked by the number of headers with an adjacent week. Ties are broken by the number
    of headers parsed, then by the number falling on `week_starts_on`, then by the convention that
    dot-separated dates are day-first.
    """
    sheet_window = Window.partitionBy("file_id")
    style_window = Window.partitionBy("file_id", "style")
    read = read.withColumn(
        "possible", F.flatten(F.collect_list(F.array(*_DATE_ORDERS)).over(sheet_window))
    )
    scores = []
    for preference, order in enumerate(_DATE_ORDERS):
        is_week_start = F.next_day(F.date_sub(order, 1), week_starts_on) == F.col(order)
        score = F.struct(
            F.count_if(_has_adjacent_week(F.col(order), "possible"))
            .over(style_window)
            .alias("weekly"),
            F.count(order).over(style_window).alias("dated"),
            F.count_if(is_week_start).over(style_window).alias("usual"),
            (F.col("style").contains(".") & F.lit(order == "day_first")).alias(
                "customary"
            ),
            F.lit(-preference).alias("preference"),
            F.lit(order).alias("name"),
            F.col(order).alias("date"),
        )
        scores.append(score)
    ranked_df = read.withColumn("ranked", F.sort_array(F.array(*scores), asc=False))
    return ranked_df.withColumn(
        "ranked", F.expr("filter(ranked, each -> each.date IS NOT NULL)")
    )


def _with_selected_candidate(ranked_df: DataFrame) -> DataFrame:
    """Add the selected candidate as `choice` and its date as `guess`.

    Prefer the highest-ranked candidate with an adjacent week, falling back to the top candidate.
    """
    other_dates = F.array_remove(
        F.collect_list(F.expr("get(ranked, 0).date")).over(
            Window.partitionBy("file_id")
        ),
        F.expr("get(ranked, 0).date"),
    )
    adjacent_candidates = F.filter(
        "ranked", lambda candidate: _has_adjacent_week(candidate["date"], "others")
    )
    return (
        ranked_df.withColumn("others", other_dates)
        .withColumn(
            "choice", F.coalesce(F.get(adjacent_candidates, 0), F.get("ranked", 0))
        )
        .withColumn("guess", F.coalesce("choice.date", "week_start_date"))
    )


def _has_adjacent_week(date: Column, dates_col: str) -> Column:
    return F.arrays_overlap(
        dates_col, F.array(F.date_sub(date, 7), F.date_add(date, 7))
    )


def _interpolate_week_date() -> Column:
    """Interpolate at one week per column if the nearest dated columns on both sides agree."""
    forward_window = Window.partitionBy("file_id").orderBy("column_no")
    backward_window = Window.partitionBy("file_id").orderBy(F.desc("column_no"))
    origin = F.expr("date_sub(guess, 7 * column_no)")
    left_origin = F.last(origin, ignorenulls=True).over(forward_window)
    right_origin = F.last(origin, ignorenulls=True).over(backward_window)
    in_gap = (left_origin == right_origin) & F.col("has_number")
    return F.when(in_gap, F.date_add(left_origin, 7 * F.col("column_no")))
