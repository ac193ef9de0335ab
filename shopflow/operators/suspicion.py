"""How unlikely each employee's number of purchases without takings is."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions import amount


def chance_of_at_least(hits: int, tries: int, rate: float) -> float:
    """The probability of ``hits`` or more in ``tries`` independent tries that each hit with probability ``rate``.

    The terms from ``hits`` on are added up until the rest no longer counts; below
    the expected number the terms before ``hits`` are fewer, so their sum is
    taken from one.
    """
    if hits <= 0 or rate >= 1:
        return 1.0
    if rate <= 0:
        return 0.0
    upper = hits > tries * rate
    at = hits if upper else hits - 1
    log_term = math.lgamma(tries + 1) - math.lgamma(at + 1) - math.lgamma(tries - at + 1) + at * math.log(rate) + (tries - at) * math.log1p(-rate)
    term = total = 1.0
    odds = rate / (1 - rate)
    while term > total * 1e-17:
        if upper:
            term *= (tries - at) / (at + 1) * odds
            at += 1
        else:
            term *= at / (tries - at + 1) / odds
            at -= 1
        total += term
    part = math.exp(log_term + math.log(total))
    return min(1.0, part if upper else 1 - part)


def employees_to_audit(purchases: DataFrame) -> DataFrame:
    """Per employee the ``purchases``, those without takings, and the ``chance`` of at least as many.

    A purchase is without takings if its amount is zero or negative. The chance
    takes each purchase to be so with the same probability, their share of all
    purchases. Employee ids are exact text; purchases without one are left out.
    """

    @F.pandas_udf("double")
    def chance(hits: pd.Series, tries: pd.Series, rate: pd.Series) -> pd.Series:
        return pd.Series([chance_of_at_least(*row) for row in zip(hits.tolist(), tries.tolist(), rate.tolist())], dtype="float64")

    nothing = F.coalesce((amount() <= 0) & ~F.isnan(amount()), F.lit(False))
    counts = purchases.filter("employeeId is not null").groupBy("employeeId").agg(F.count("*").alias("purchases"), F.count_if(nothing).alias("no_takings"))
    rate = counts.agg((F.sum("no_takings") / F.sum("purchases")).alias("rate"))
    # One row with the rate of all employees.
    return counts.join(F.broadcast(rate)).select("employeeId", "purchases", "no_takings", chance("no_takings", "purchases", "rate").alias("chance"))
