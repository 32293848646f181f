"""Anomaly rules, their combination into a flag string, and the flag list text form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.catalog import POWER_RATIO_THRESHOLD
from fleetlens.functions.kpi import round_half_up


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


# Rule thresholds.  Comparisons are strict and a missing input never fires.
LOW_RPM_MIN_WIND = 6.0
LOW_RPM_MAX_RPM = 3.0
NACELLE_TEMP_MAX = 50.0
GRID_VOLTAGE_BAND = (470.0, 490.0)
CELL_TEMP_MAX = 65.0
MISMATCH_IRRADIANCE_MAX = 200.0
MISMATCH_CELL_TEMP_MIN = 50.0
STRING_FAILURE_IRRADIANCE_MIN = 100.0
STRING_FAILURE_CURRENT_MAX = 0.1


def low_power_ratio(rolling_ratio: Column | str, threshold: float = POWER_RATIO_THRESHOLD) -> Column:
    """Sustained underperformance: the rolling ratio, rounded to nine places, below threshold."""
    return round_half_up(rolling_ratio, 9) < F.lit(threshold)


def low_rpm_under_load(wind_speed: Column | str, rotor_rpm: Column | str, power: Column | str) -> Column:
    """Rotor nearly still although wind is strong and power is reported."""
    return (_c(wind_speed) > LOW_RPM_MIN_WIND) & (_c(rotor_rpm) < LOW_RPM_MAX_RPM) & (_c(power) > 0)


def high_nacelle_temp(nacelle_temp: Column | str) -> Column:
    """Nacelle temperature above 50 °C."""
    return _c(nacelle_temp) > NACELLE_TEMP_MAX


def voltage_swing(grid_voltage: Column | str) -> Column:
    """Grid voltage level outside the 470-490 V band (the bounds themselves are inside)."""
    v = _c(grid_voltage)
    return (v < GRID_VOLTAGE_BAND[0]) | (v > GRID_VOLTAGE_BAND[1])


def high_cell_temp(cell_temp: Column | str) -> Column:
    """Cell temperature above 65 °C."""
    return _c(cell_temp) > CELL_TEMP_MAX


def thermal_mismatch(irradiance: Column | str, cell_temp: Column | str) -> Column:
    """Hot cells although irradiance is low."""
    return (_c(irradiance) < MISMATCH_IRRADIANCE_MAX) & (_c(cell_temp) > MISMATCH_CELL_TEMP_MIN)


def string_failure(irradiance: Column | str, string_current: Column | str) -> Column:
    """Real irradiance but almost no string current."""
    return (_c(irradiance) > STRING_FAILURE_IRRADIANCE_MIN) & (_c(string_current) < STRING_FAILURE_CURRENT_MAX)


def combine_flags(*named_rules: tuple[str, Column]) -> Column:
    """Names of the fired rules joined by ';' in the given order; '' when none fired."""
    return F.concat_ws(";", *[F.when(rule, F.lit(name)) for name, rule in named_rules])


# A JSON array whose every element is a JSON string (escapes allowed), nothing else.
# Possessive quantifiers keep matching free of recursion, however long an entry is.
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_STRING_ARRAY = rf'^\s*+\[\s*+(?:{_STRING}\s*+(?:,\s*+{_STRING}\s*+)*+)?\]\s*+\z'


def parse_flag_list(text: Column | str) -> Column:
    """Stored flag text to a list: a JSON array of strings gives its strings in order,
    '[]' an empty list; NULL, empty or any other text (numbers, nulls, objects) gives NULL."""
    t = _c(text)
    return F.when(t.rlike(_STRING_ARRAY), F.from_json(t, "array<string>"))


def json_string(x: Column | str) -> Column:
    """A JSON string literal in ASCII: quotes, backslashes and control characters escaped,
    everything outside printable ASCII written as lower-case UTF-16 ``\\uXXXX`` escapes."""
    units = F.regexp_extract_all(F.hex(F.encode(_c(x), "UTF-16BE")), F.lit("(.{4})"), 1)

    def esc(h: Column) -> Column:
        u = F.conv(h, 16, 10).cast("int")
        return (
            F.when(u == 0x22, F.lit('\\"'))
            .when(u == 0x5C, F.lit("\\\\"))
            .when(u == 0x0A, F.lit("\\n"))
            .when(u == 0x0D, F.lit("\\r"))
            .when(u == 0x09, F.lit("\\t"))
            .when(u == 0x08, F.lit("\\b"))
            .when(u == 0x0C, F.lit("\\f"))
            .when((u < 0x20) | (u >= 0x7F), F.format_string("\\u%04x", u))
            .otherwise(F.chr(u))
        )

    return F.concat(F.lit('"'), F.array_join(F.transform(units, esc), ""), F.lit('"'))


def flags_json(flags: Column | str) -> Column:
    """Flag list as JSON text with ', ' between entries, as in ``["A", "A;B"]``;
    an empty list gives ``[]`` and NULL stays NULL."""
    f = _c(flags)
    return F.when(
        f.isNotNull(),
        F.concat(F.lit("["), F.array_join(F.transform(f, json_string), ", "), F.lit("]")),
    )
