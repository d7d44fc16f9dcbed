"""Conversion of mass units written as a prefix and a substance, such as ``ktCO2`` or ``Mt NO2``.

Only the mass is rescaled. The substance is a label and is not converted.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from airledger.functions.numbers import as_column

# Base-10 exponent of each mass prefix, relative to one kilogram.
MASS_EXPONENTS = {"kg": 0, "t": 3, "kt": 6, "Gg": 6, "Mt": 9, "Tg": 9}


def mass_factor(source: str, target: str) -> float:
    """Return the multiplier that converts an amount from the source prefix to the target prefix."""
    return 10.0 ** (MASS_EXPONENTS[source] - MASS_EXPONENTS[target])


def unit_factor(unit: Column | str, target: str) -> Column:
    """Return the conversion factor from each row's unit to the target prefix, or null for an unknown prefix."""
    return _map_unit_prefix(
        as_column(unit), lambda prefix: F.lit(mass_factor(prefix, target))
    )


def rewrite_unit(unit: Column | str, target: str, suffix: str = "") -> Column:
    """Rewrite a unit with the target prefix, e.g. ``ktCO2`` to ``Mt CO2``. Return null for an unknown prefix."""
    unit = as_column(unit)
    substance = _map_unit_prefix(
        unit, lambda prefix: F.substr(unit, F.lit(len(prefix) + 1))
    )
    return F.concat(F.lit(f"{target} "), F.trim(substance), F.lit(suffix))


def _map_unit_prefix(unit: Column, build_expr: Callable[[str], Column]) -> Column:
    return F.coalesce(
        *(
            F.when(unit.startswith(prefix), build_expr(prefix))
            for prefix in MASS_EXPONENTS
        )
    )
