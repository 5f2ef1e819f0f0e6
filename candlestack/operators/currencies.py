"""Turnover of all pairs in one currency, through several pairs where needed.

A day's closes link currencies: a pair turns its base into its quote currency at its close,
and back at the inverse.  Each day's few hundred to thousands of pairs are searched on
their own, so days spread over all tasks.
"""

from __future__ import annotations

from collections import defaultdict

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlestack.functions import normalized_symbol
from candlestack.operators import daily
from candlestack.sources.workspace import stored

TARGET = "USDC"
QUOTES = ("USDC", "USDT", "FDUSD", "BTC", "ETH", "EUR", "TRY")


def quote_currency(symbol: str | Column) -> Column:
    """The known currency that ends a pair code, else null."""
    symbol = F.col(symbol) if isinstance(symbol, str) else symbol
    return F.coalesce(*[F.when(symbol.endswith(q), q) for q in QUOTES])


def rates_of_day(pairs: pd.DataFrame) -> pd.DataFrame:
    """Worth of each quote currency in the target on one date, along the path of fewest pairs.

    Of equally short paths the one counts whose symbols, read from the currency on, sort first.
    """
    ways = defaultdict(list)
    for row in pairs.itertuples(index=False):
        ways[row.base].append((row.symbol, row.quote, row.close))
        ways[row.quote].append((row.symbol, row.base, 1 / row.close))
    distance, reached = {TARGET: 0}, [TARGET]
    for currency in reached:
        for _, other, _ in ways[currency]:
            if other not in distance:
                distance[other] = distance[currency] + 1
                reached.append(other)
    rates = {TARGET: 1.0}
    for currency in reached[1:]:  # nearest first
        nearer = (way for way in ways[currency] if distance[way[1]] == distance[currency] - 1)
        _, other, rate = min(nearer)
        rates[currency] = rate * rates[other]
    known = [(q, rates[q]) for q in QUOTES if q in rates]
    return pd.DataFrame({"date": pairs["date"].iloc[0], "quote_asset": [q for q, _ in known], "usdc_rate": [r for _, r in known]})


def turnover_in_usdc(fact: DataFrame) -> DataFrame:
    """The daily rollup's turnover with its quote currency, that currency's rate and the turnover in USDC.

    Symbols are normalised first.  The rate is 1 for USDC and null where no path of pairs
    with a close above 0 leads there on that date; a pair without a known quote currency has none.
    """
    rows = daily.daily_rollup(fact.withColumn("symbol", normalized_symbol("symbol"))).withColumn(
        "quote_asset", quote_currency("symbol")
    )
    rows = stored(rows, "daily-turnover")
    first = Window.partitionBy("date", "symbol").orderBy("market", "interval")
    base = F.expr("left(symbol, char_length(symbol) - char_length(quote_asset))")
    pairs = (
        rows.where("close > 0 and quote_asset is not null").withColumn("nth", F.row_number().over(first))
        .select("date", "symbol", "close", base.alias("base"), F.col("quote_asset").alias("quote"), "nth")
        .where("nth = 1 and base != ''")
    )
    rates = pairs.groupBy("date").applyInPandas(rates_of_day, "date date, quote_asset string, usdc_rate double")
    rate = F.when(F.col("quote_asset") == TARGET, 1.0).otherwise(F.col("usdc_rate"))
    return rows.join(rates, ["date", "quote_asset"], "left").select(
        "date", "symbol", "market", "interval", "quote_asset", "value_traded",
        rate.alias("usdc_rate"), (F.col("value_traded") * rate).alias("turnover_usdc"),
    )
