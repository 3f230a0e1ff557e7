"""Load exchange rates from a user-supplied table or static defaults."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from txrisk.runtime import create_metadata_df
from txrisk.schemas import EXCHANGE_RATES
from txrisk.sources.tables import Table

# Approximate USD per unit, keyed by ISO code and by the currency names used in transfer files.
DEFAULT_USD_RATES = {
    "USD": Decimal("1.0"),
    "EUR": Decimal("1.08"),
    "GBP": Decimal("1.27"),
    "JPY": Decimal("0.0067"),
    "CAD": Decimal("0.74"),
    "AUD": Decimal("0.65"),
    "CHF": Decimal("1.13"),
    "CNY": Decimal("0.14"),
    "INR": Decimal("0.012"),
    "BRL": Decimal("0.20"),
    "MXN": Decimal("0.058"),
    "SGD": Decimal("0.74"),
    "HKD": Decimal("0.128"),
    "NZD": Decimal("0.60"),
    "SEK": Decimal("0.095"),
    "KRW": Decimal("0.00075"),
    "NOK": Decimal("0.095"),
    "PLN": Decimal("0.25"),
    "ZAR": Decimal("0.055"),
    "THB": Decimal("0.029"),
    "US Dollar": Decimal("1.0"),
    "Euro": Decimal("1.08"),
    "Bitcoin": Decimal("45000.0"),
    "Australian Dollar": Decimal("0.65"),
    "Yen": Decimal("0.0067"),
    "Yuan": Decimal("0.14"),
    "Rupee": Decimal("0.012"),
    "Real": Decimal("0.20"),
    "Peso": Decimal("0.058"),
    "Pound Sterling": Decimal("1.27"),
    "Canadian Dollar": Decimal("0.74"),
    "Swiss Franc": Decimal("1.13"),
    "Ringgit": Decimal("0.22"),
    "Ruble": Decimal("0.011"),
    "Rupiah": Decimal("0.000065"),
    "Won": Decimal("0.00075"),
    "Rand": Decimal("0.055"),
    "Lira": Decimal("0.033"),
    "Dong": Decimal("0.000040"),
    "Shekel": Decimal("0.27"),
    "Baht": Decimal("0.029"),
    "Krone": Decimal("0.095"),
    "Zloty": Decimal("0.25"),
    "Riyal": Decimal("0.27"),
    "Saudi Riyal": Decimal("0.27"),
    "Dirham": Decimal("0.27"),
    "Dinar": Decimal("3.25"),
    "UK Pound": Decimal("1.27"),
    "Mexican Peso": Decimal("0.058"),
    "Brazil Real": Decimal("0.20"),
}


def read_rates(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Read ``currency`` and ``usd_rate`` from Parquet, or use the defaults if ``path`` is None."""
    if path is not None:
        return Table(spark, path, EXCHANGE_RATES).read()
    rows = [
        {"currency": currency, "usd_rate": rate}
        for currency, rate in DEFAULT_USD_RATES.items()
    ]
    return create_metadata_df(spark, rows, EXCHANGE_RATES)
