"""Column expressions shared by the jobs. All are built-in Spark functions, so
they stay inside whole-stage code generation; none is a Python UDF."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICROS_PER_DAY = 86_400_000_000

# Championship points for places 1 to 10; every other place scores 0.
POINTS_BY_PLACE = (25, 18, 15, 12, 10, 8, 6, 4, 2, 1)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def icontains(c: str | Column, text: str | Column) -> Column:
    """Case-blind substring test; a null value is no match."""
    needle = F.lower(text) if isinstance(text, Column) else F.lit(text.lower())
    return F.coalesce(F.lower(col(c)).contains(needle), F.lit(False))


def session_kind(session_type: str | Column = "session_type",
                 session_name: str | Column = "session_name") -> Column:
    """practice / qualifying / sprint / race / other, first case-blind hit wins.

    'practice' or 'qualifying' in the type or the name, then 'sprint' in
    either, then 'race' in the type only. Sprint Qualifying is qualifying.
    """
    t, n = col(session_type), col(session_name)

    def either(word: str) -> Column:
        return icontains(t, word) | icontains(n, word)

    return (F.when(either("practice"), "practice")
            .when(either("qualifying"), "qualifying")
            .when(either("sprint"), "sprint")
            .when(icontains(t, "race"), "race")
            .otherwise("other"))


def text_to_seconds(c: str | Column) -> Column:
    """Seconds from text that is a number or ``[HH:]MM:SS[.fff]``; junk is null."""
    text = col(c).cast("string")
    parts = F.split(text, ":")

    def part(i: int) -> Column:
        return parts.getItem(i).try_cast("double")

    clock = (F.when(F.size(parts) == 3, part(0) * 3600 + part(1) * 60 + part(2))
             .when(F.size(parts) == 2, part(0) * 60 + part(1)))
    return F.coalesce(text.try_cast("double"), clock)


def to_seconds(df: DataFrame, name: str) -> Column:
    """A duration column in seconds: numbers are seconds already, text is parsed."""
    if isinstance(df.schema[name].dataType, T.NumericType):
        return F.col(name).cast("double")
    return text_to_seconds(name)


def to_double(df: DataFrame, name: str) -> Column:
    """A measure as double; unreadable text becomes null."""
    if isinstance(df.schema[name].dataType, T.NumericType):
        return F.col(name).cast("double")
    return F.col(name).cast("string").try_cast("double")


def to_whole_number(df: DataFrame, name: str) -> Column:
    """An integer from a number or text ('3.0' is 3); fractions and junk are null."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return F.col(name).cast("int")
    d = F.col(name).cast("string").try_cast("double")
    return F.when(d == F.floor(d), d.try_cast("int"))


def micros(c: str | Column) -> Column:
    """Microseconds since the epoch, independent of the session time zone."""
    return F.unix_micros(col(c).cast("timestamp"))


def utc_day_start(c: str | Column) -> Column:
    """Start of the UTC day of a timestamp, computed without the session zone."""
    m = micros(c)
    return F.timestamp_micros(m - F.pmod(m, F.lit(MICROS_PER_DAY)))


def latest_non_null(date: str | Column = "date", position: str | Column = "position") -> Column:
    """Aggregate: struct(date, position) of the latest row with a position;
    equal dates go to the greater position."""
    d, p = col(date), col(position)
    return F.max(F.when(p.isNotNull(), F.struct(d.alias("date"), p.alias("position"))))


def latest_row(date: str | Column = "date", position: str | Column = "position") -> Column:
    """Aggregate: struct(date, has_position, position) of the latest row,
    null positions included; at equal dates a position beats none and the
    greater position wins."""
    d, p = col(date), col(position)
    return F.max(F.struct(d.alias("date"), p.isNotNull().alias("has_position"),
                          p.alias("position")))


def points_for(position: str | Column) -> Column:
    """Championship points for a finishing place (0 outside the top ten)."""
    table = F.array(*[F.lit(v) for v in POINTS_BY_PLACE])
    p = col(position)
    return F.coalesce(F.when((p >= 1) & (p <= len(POINTS_BY_PLACE)),
                             F.element_at(table, p)), F.lit(0))


def driver_label(name: str | Column, number: str | Column) -> Column:
    """'<name> (#n)' when the name is known, else 'Driver #n'."""
    n = col(number).cast("string")
    return F.coalesce(F.concat(col(name), F.lit(" (#"), n, F.lit(")")),
                      F.concat(F.lit("Driver #"), n))


def pop_std_from_sums(s: Column, s2: Column, n: Column) -> Column:
    """Population standard deviation from a sum, a sum of squares and a count.

    Used over positions (small integers), whose sums are exact in doubles.
    """
    mean = s / n
    return F.when(n > 0, F.sqrt(F.greatest(s2 / n - mean * mean, F.lit(0.0))))
