"""Register address decoding: signal base, node slot, signal name and unit."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.catalog import CHART_SIGNALS, REGISTER_STRIDE, SIGNALS, SOLAR_BASES, WIND_BASES


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _lookup(mapping: dict[int, str], key: Column) -> Column:
    literal = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in mapping.items()))
    return F.element_at(literal, key)


def base(register: Column | str = "register", stride: int | None = REGISTER_STRIDE) -> Column:
    """Signal base: the non-negative remainder of the address by the stride."""
    r = _c(register)
    return F.pmod(r, F.lit(stride)) if stride else r


def slot(register: Column | str = "register", stride: int = REGISTER_STRIDE) -> Column:
    """1-based node slot: floor(address / stride) + 1."""
    r = _c(register)
    return ((r - F.pmod(r, F.lit(stride))) / F.lit(stride)).cast("int") + F.lit(1)


def signal_name(base_col: Column) -> Column:
    """Frame column name of a signal base; NULL outside the catalogue."""
    return _lookup({b: name for b, (name, _) in SIGNALS.items()}, base_col)


def chart_signal(base_col: Column) -> Column:
    """Chart label of a signal base; both power bases read ``power_output``."""
    return _lookup(CHART_SIGNALS, base_col)


def signal_unit(base_col: Column) -> Column:
    """Unit of a signal base; NULL outside the catalogue."""
    return _lookup({b: unit for b, (_, unit) in SIGNALS.items()}, base_col)


def is_wind_id(node_id: Column | str = "node_id") -> Column:
    """The id rule: an id starting with ``wind`` (case matters) is wind, anything else solar."""
    return _c(node_id).startswith("wind")


def kind_by_id(node_id: Column | str = "node_id") -> Column:
    """'wind' or 'solar' by the id rule."""
    return F.when(is_wind_id(node_id), F.lit("wind")).otherwise(F.lit("solar"))


def kind_bases_ok(kind: Column, base_col: Column) -> Column:
    """True when a base belongs to the catalogue of the node's kind."""
    return F.when(kind == "wind", base_col.isin(*WIND_BASES)).otherwise(base_col.isin(*SOLAR_BASES))


def node_number(node_id: Column | str = "node_id") -> Column:
    """The integer after the last underscore of a node id; NULL without one or without digits."""
    digits = F.regexp_extract(_c(node_id), r"_(\d+)$", 1)
    return F.when(digits != "", digits.try_cast("long"))
