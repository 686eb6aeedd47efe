"""Arithmetic on amounts and tariffs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rint, when

# The balance on which a card's monthly interest is quoted.
QUOTED_PRINCIPAL = 1000


def monthly_cost(
    interest_rate: Column,
    commission: Column,
    insurance_fee: Column,
    principal: float = QUOTED_PRINCIPAL,
) -> Column:
    """Return interest on the principal plus commission and insurance, unrounded, or null if any input is null."""
    return interest_rate * principal + commission + insurance_fee


def compute_tariff_cost() -> Column:
    """Compute the monthly cost from a row's three tariff columns."""
    return monthly_cost(col("interest_rate"), col("commission"), col("insurance_fee"))


def cents(amount: Column | str) -> Column:
    """Convert an amount to integer cents, rounding half away from zero, so sums are exact in any order."""
    scaled = (col(amount) if isinstance(amount, str) else amount) * 100
    rounded = rint(scaled)
    # Use F.round only for exact ties: it converts to decimal and is several times slower.
    return (
        when(F.abs(scaled - rounded) == 0.5, F.round(scaled))
        .otherwise(rounded)
        .cast("bigint")
    )
