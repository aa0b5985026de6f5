"""Funnel measures: which events count towards which report column.

Four rule sets exist and they are not interchangeable:

* ``REGION``  — the regional report of the landed log;
* ``DIMENSION`` — the app, device, network, carrier and channel reports;
* ``CITY_BASIC`` — the city report of the delimited log;
* ``APP_BASIC`` — the app report of the delimited log, where a winning bid
  with an order counts as a bid only.

Shorthand used in the docstrings: ``m`` requestmode, ``n`` processnode;
E, B, I, W the effective, billing, bid and win flags equal 1; O an order id
other than 0; P a platform provider id of at least 100000; H order and
creative ids both above 200000.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

COUNT_MEASURES = ("raw_requests", "valid_requests", "ad_requests", "bids", "wins",
                  "impressions", "clicks", "media_impressions", "media_clicks")
AMOUNT_MEASURES = ("win_amount", "payment_amount")


def _terms():
    c = F.col
    return dict(
        m=c("requestmode"), n=c("processnode"),
        E=c("iseffective") == 1, B=c("isbilling") == 1, I=c("isbid") == 1,
        W=c("iswin") == 1, O=c("adorderid") != 0,
        P=c("adplatformproviderid") >= 100000,
        H=(c("adorderid") > 200000) & (c("adcreativeid") > 200000),
    )


@dataclass(frozen=True)
class RuleSet:
    """Named conditions per measure; an absent measure is not reported."""
    name: str
    counts: dict          # measure -> callable(terms) -> Column
    win_amount: object    # callable(terms) -> Column, over which winprice sums
    payment_amount: object

    def count_columns(self) -> list[str]:
        return [m for m in COUNT_MEASURES if m in self.counts]

    def flag_columns(self) -> list[Column]:
        """Per-event 0/1 counts and amounts, in report order."""
        t = _terms()
        cols = [F.when(self.counts[m](t), F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias(m)
                for m in self.count_columns()]
        cols.append(F.when(self.win_amount(t), F.col("winprice") / 1000.0)
                    .otherwise(F.lit(0.0)).alias("win_amount"))
        cols.append(F.when(self.payment_amount(t), F.col("adpayment") / 1000.0)
                    .otherwise(F.lit(0.0)).alias("payment_amount"))
        return cols

    def sum_columns(self) -> list[Column]:
        """Aggregates over a group: counts as bigint; amounts are summed
        prices divided by 1000, 0 when no event qualifies."""
        t = _terms()
        cols = [F.sum(F.when(self.counts[m](t), F.lit(1)).otherwise(F.lit(0))).cast("bigint").alias(m)
                for m in self.count_columns()]
        cols.append((F.sum(F.when(self.win_amount(t), F.col("winprice")).otherwise(F.lit(0.0)))
                     / 1000.0).alias("win_amount"))
        cols.append((F.sum(F.when(self.payment_amount(t), F.col("adpayment")).otherwise(F.lit(0.0)))
                     / 1000.0).alias("payment_amount"))
        return cols


REGION = RuleSet(
    "region",
    counts=dict(
        raw_requests=lambda t: (t["m"] == 1) & (t["n"] >= 1),
        valid_requests=lambda t: (t["m"] == 1) & (t["n"] >= 2),
        ad_requests=lambda t: (t["m"] == 1) & (t["n"] == 3),
        bids=lambda t: t["P"] & t["E"] & t["B"] & t["I"] & t["O"],
        wins=lambda t: t["P"] & t["E"] & t["B"] & t["W"],
        impressions=lambda t: (t["m"] == 2) & t["E"],
        clicks=lambda t: (t["m"] == 3) & t["E"],
        media_impressions=lambda t: (t["m"] == 2) & t["E"] & t["B"],
        media_clicks=lambda t: (t["m"] == 3) & t["E"] & t["B"],
    ),
    win_amount=lambda t: t["P"] & t["E"] & t["B"] & t["W"] & t["H"],
    payment_amount=lambda t: t["P"] & t["E"] & t["B"] & t["W"] & t["H"],
)

DIMENSION = RuleSet(
    "dimension",
    counts=dict(
        raw_requests=lambda t: (t["m"] <= 2) & (t["n"] == 1),
        valid_requests=lambda t: (t["m"] >= 1) & (t["n"] >= 2),
        ad_requests=lambda t: (t["m"] == 1) & (t["n"] == 3),
        bids=lambda t: t["P"] & t["E"] & t["B"] & t["I"] & t["O"],
        wins=lambda t: t["P"] & t["E"] & t["B"] & t["W"] & t["O"],
        impressions=lambda t: (t["m"] == 2) & t["E"],
        clicks=lambda t: (t["m"] == 3) & t["E"] & t["O"],
        media_impressions=lambda t: (t["m"] == 2) & t["E"] & t["B"] & t["I"] & t["W"],
        media_clicks=lambda t: (t["m"] == 3) & t["E"] & t["B"] & t["I"] & t["W"],
    ),
    win_amount=lambda t: t["P"] & t["E"] & t["B"] & t["W"] & t["H"],
    payment_amount=lambda t: t["P"] & t["E"] & t["B"] & t["I"] & t["W"] & t["H"],
)

CITY_BASIC = RuleSet(
    "city_basic",
    counts=dict(
        valid_requests=lambda t: (t["m"] == 1) & (t["n"] >= 2),
        ad_requests=lambda t: (t["m"] == 1) & (t["n"] == 3),
        bids=lambda t: t["E"] & t["B"] & t["I"] & t["O"],
        wins=lambda t: t["E"] & t["B"] & t["W"],
        impressions=lambda t: (t["m"] == 2) & t["E"],
        clicks=lambda t: (t["m"] == 3) & t["E"],
    ),
    win_amount=lambda t: t["E"] & t["B"] & t["W"],
    payment_amount=lambda t: t["E"] & t["B"] & t["W"],
)


def _basic_win(t):
    return t["E"] & t["B"] & t["W"] & ~(t["I"] & t["O"])


APP_BASIC = RuleSet(
    "app_basic",
    counts=dict(
        raw_requests=lambda t: (t["m"] == 1) & t["n"].isin(1, 2, 3),
        valid_requests=lambda t: (t["m"] == 1) & t["n"].isin(2, 3),
        ad_requests=lambda t: (t["m"] == 1) & (t["n"] == 3),
        bids=lambda t: t["E"] & t["B"] & t["I"] & t["O"],
        wins=_basic_win,
        impressions=lambda t: (t["m"] == 2) & t["E"],
        clicks=lambda t: (t["m"] == 3) & t["E"],
    ),
    win_amount=_basic_win,
    payment_amount=_basic_win,
)

# Measures the per-dimension reports publish (media counts stay internal).
REPORT_COUNTS = ("raw_requests", "valid_requests", "ad_requests", "bids", "wins",
                 "impressions", "clicks")
