"""Parse and serialize trips as CSV lines: 17 comma-separated fields, with no quoting or trimming."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, TimestampType

from farelane.functions.numbers import all_finite, all_not_null
from farelane.schema import DURATION, RECORD, RECORD_FIELDS
from farelane.session import use_utc

# Required field formats. Spark's built-in CSV reader is far more permissive.
TEXT_PATTERN = "[^,]*"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
TIME_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
NUMBER_PATTERN = "-?[0-9]+([.][0-9]+)?"
INTEGER_PATTERN = "-?[0-9]+"

ERROR_COLUMNS = ("reason", "n_fields", "bad_field")

_TEXTS, _TIMES, _NUMBERS = (
    [field.name for field in RECORD if field.dataType == data_type]
    for data_type in (StringType(), TimestampType(), DoubleType())
)


def decode_lines(
    df: DataFrame, line_col: str, whole_seconds: bool = False
) -> DataFrame:
    """Drop null and empty lines, then add the 17 typed fields and the `ERROR_COLUMNS`.

    `reason` is null for a valid line, otherwise `field_count`, `bad_time` or `bad_number`. For the
    last two, `bad_field` is the 1-based position of the first invalid field. If `whole_seconds` is
    set, the duration must be a 32-bit integer.
    """
    use_utc(df.sparkSession)
    parse_rules = [_field_parse_rule(name, whole_seconds) for name in RECORD_FIELDS]
    # Fast path: one full-line regex match lets nearly all lines skip the per-field matches.
    well_formed_sql = _full_match_sql(
        line_col, ",".join(pattern for pattern, _ in parse_rules)
    )
    raw_fields = (f"get(_fields, {index})" for index in range(len(RECORD_FIELDS)))
    typed_fields_sql = ", ".join(
        f"IF(_well_formed OR {_full_match_sql(raw_field, pattern)}, {cast_template.format(raw_field)}, NULL) AS {name}"
        for name, raw_field, (pattern, cast_template) in zip(
            RECORD_FIELDS, raw_fields, parse_rules
        )
    )
    first_null_sql = " ".join(
        f"WHEN {name} IS NULL THEN {position}"
        for position, name in enumerate(RECORD_FIELDS, 1)
    )
    count_mismatch_sql = f"n_fields != {len(RECORD_FIELDS)}"
    timestamp_positions = tuple(RECORD_FIELDS.index(name) + 1 for name in _TIMES)
    # `inline` blocks predicate pushdown, so each line is split and parsed exactly once.
    return (
        df.filter(f"{line_col} != ''")
        .selectExpr(
            "*",
            f"split({line_col}, ',') AS _fields",
            f"{well_formed_sql} AS _well_formed",
        )
        .selectExpr(
            *df.columns,
            f"inline(array(struct({typed_fields_sql}, size(_fields) AS n_fields)))",
        )
        .selectExpr(
            "*",
            f"CASE WHEN {count_mismatch_sql} THEN NULL {first_null_sql} END AS bad_field",
        )
        .selectExpr(
            "*",
            f"CASE WHEN {count_mismatch_sql} THEN 'field_count' WHEN bad_field IN {timestamp_positions}"
            " THEN 'bad_time' WHEN bad_field IS NOT NULL THEN 'bad_number' END AS reason",
        )
    )


def _field_parse_rule(name: str, whole_seconds: bool) -> tuple[str, str]:
    """Return a field's validation regex and the SQL template that casts its raw value."""
    if name in _TEXTS:
        return TEXT_PATTERN, "{}"
    if name in _TIMES:
        return TIME_PATTERN, "try_cast({} AS TIMESTAMP_LTZ)"
    if name == DURATION and whole_seconds:
        return INTEGER_PATTERN, "CAST(try_cast({} AS INT) AS DOUBLE)"
    return NUMBER_PATTERN, "try_cast({} AS DOUBLE)"


def _full_match_sql(expr: str, pattern: str) -> str:
    return rf"{expr} RLIKE r'\A{pattern}\z'"


def is_valid_record() -> Column:
    """Check whether a decoded line or message is a valid trip record."""
    return F.col("reason").isNull()


def assert_valid_record(line_col: str) -> Column:
    """Evaluate to true for a valid line; otherwise fail the job with an error quoting the line."""
    error_message = F.format_string("Bad trip record (%s): '%s'", "reason", line_col)
    return F.assert_true(is_valid_record(), error_message).isNull()


def parse_trips(
    df: DataFrame, line_col: str, fail: bool = False, whole_seconds: bool = False
) -> DataFrame:
    """Replace `line_col` with parsed trip fields. Drop invalid lines, or raise if `fail` is set."""
    is_valid = assert_valid_record(line_col) if fail else is_valid_record()
    return (
        decode_lines(df, line_col, whole_seconds)
        .filter(is_valid)
        .drop(line_col, *ERROR_COLUMNS)
    )


def is_serializable() -> Column:
    """Check whether a trip can be serialized to a CSV line and parsed back."""
    has_no_delimiters = ~F.concat(*_TEXTS).rlike(r"[,\r\n]")
    return all_not_null(*RECORD_FIELDS) & all_finite(*_NUMBERS) & has_no_delimiters


def encode_trip_line() -> Column:
    """Serialize a trip to CSV, with whole seconds for duration and six decimals for other numbers."""
    return F.expr(f"concat_ws(',', {', '.join(map(_encode_field, RECORD_FIELDS))})")


def _encode_field(name: str) -> str:
    if name in _TEXTS:
        return name
    if name in _TIMES:
        return f"date_format({name}, '{TIME_FORMAT}')"
    scale = 0 if name == DURATION else 6
    decimal_sql = f"CAST(try_cast({name} AS DECIMAL(38, {scale})) AS STRING)"
    return f"coalesce({decimal_sql}, format_string('%.{scale}f', {name}))"
