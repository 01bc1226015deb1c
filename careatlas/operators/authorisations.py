"""Expiry reporting for care authorisations."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count_if, lit, when

from careatlas.functions.numbers import iso_date
from careatlas.registry import Registry


def summarize_authorisation_expiry(
    registry: Registry, as_of: date, months: int = 12
) -> DataFrame:
    """Count authorisations that have expired, expire within ``months`` or later, per department and activity group.

    End dates are parsed strictly: anything other than a valid ``yyyy-MM-dd`` date is counted as undated.
    """
    end_date = col("end")
    horizon = add_months(lit(as_of), months)
    return (
        registry.activities.withColumn("end", iso_date("datefin"))
        .groupBy("departement", "groupe_activites")
        .agg(
            count_if(end_date < as_of).alias("nb_expired"),
            count_if((end_date >= as_of) & (end_date < horizon)).alias("nb_expiring"),
            count_if(end_date >= horizon).alias("nb_later"),
            count_if(end_date.isNull()).alias("nb_undated"),
            F.min(when(end_date >= as_of, end_date)).alias("next_end"),
        )
    )
