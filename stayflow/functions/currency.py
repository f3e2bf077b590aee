"""Currency display strings for cost tables, computed JVM-side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Symbols shown before the amount; any other currency shows its code and a space.
CURRENCY_SYMBOLS = {"INR": "₹", "USD": "$", "EUR": "€", "GBP": "£"}


def format_currency(amount: Column, currency: Column) -> Column:
    """Whole units (halves to even) with grouping in the currency's style.

    INR uses Indian grouping (12,34,567), EUR dots (1.234.567), USD and GBP
    and any other code commas.  A minus sign follows the symbol.
    """
    whole = F.bround(amount, 0).cast("long")
    digits = F.abs(whole).cast("string")
    sign = F.when(whole < 0, F.lit("-")).otherwise(F.lit(""))
    western = F.regexp_replace(digits, r"(\d)(?=(\d{3})+$)", "$1,")
    indian = F.regexp_replace(digits, r"(\d)(?=(\d\d)*\d{3}$)", "$1,")
    body = (F.when(currency == "INR", indian)
            .when(currency == "EUR", F.translate(western, ",", "."))
            .otherwise(western))
    prefix = F.when(currency == "INR", F.lit("₹"))
    for code, symbol in CURRENCY_SYMBOLS.items():
        if code != "INR":
            prefix = prefix.when(currency == code, F.lit(symbol))
    prefix = prefix.otherwise(F.concat(currency, F.lit(" ")))
    return F.concat(prefix, sign, body)
