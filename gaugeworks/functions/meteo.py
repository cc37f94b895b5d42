"""Standard meteorological formulas. Temperatures are in degrees Celsius."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Coefficients of the Magnus formula over water; the second is in degrees Celsius.
MAGNUS_B, MAGNUS_C = 17.62, 243.12

# Solar constant in MJ/m^2/day, and the factor converting MJ/m^2 to equivalent evaporation in mm.
SOLAR_CONSTANT = 0.0820 * 24 * 60
MM_PER_MEGAJOULE = 0.408


def dew_point(celsius: Column, humidity_percent: Column) -> Column:
    """Compute the dew point using the Magnus formula. Returns null on division by zero."""
    gamma = F.log(humidity_percent / 100) + F.try_divide(
        MAGNUS_B * celsius, MAGNUS_C + celsius
    )
    return F.try_divide(MAGNUS_C * gamma, MAGNUS_B - gamma)


def extraterrestrial_radiation(latitude: Column, day: Column) -> Column:
    """Compute daily top-of-atmosphere solar radiation in MJ/m^2 (FAO-56, eq. 21)."""
    phi = F.radians(latitude)
    day_angle = F.dayofyear(day) * (2 * math.pi / 365)
    declination = 0.409 * F.sin(day_angle - 1.39)
    # Clamp the acos argument to handle polar day and polar night.
    sunset_angle = F.acos(
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), -F.tan(phi) * F.tan(declination)))
    )
    sin_term = sunset_angle * F.sin(phi) * F.sin(declination)
    cos_term = F.cos(phi) * F.cos(declination) * F.sin(sunset_angle)
    return (
        SOLAR_CONSTANT
        / math.pi
        * (1 + 0.033 * F.cos(day_angle))
        * (sin_term + cos_term)
    )


def evapotranspiration_mm(
    min_temp: Column, max_temp: Column, radiation: Column
) -> Column:
    """Compute daily reference evapotranspiration using the Hargreaves equation (FAO-56, eq. 52)."""
    temp_term = F.greatest((min_temp + max_temp) / 2 + 17.8, F.lit(0.0))
    return (
        0.0023 * temp_term * F.sqrt(max_temp - min_temp) * MM_PER_MEGAJOULE * radiation
    )
