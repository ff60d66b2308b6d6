"""Parameters of a tick feed: currencies, watch list, market time zone."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class FeedConfig:
    """Describes the shape of a price feed.

    ``currencies`` are the upper-case labels written to the ``currency``
    column; each label ``C`` reads the payload fields ``price_c`` and
    ``volume_c``.  ``assets`` is the accepted watch list used by the data
    tests.  ``zone`` is the market time zone whose wall clock defines the
    trade date.
    """

    currencies: tuple[str, ...] = ("AUD", "USD")
    assets: tuple[str, ...] = ("bitcoin", "ethereum")
    zone: str = "Australia/Melbourne"
    price_low: float = 0.0
    price_high: float = 500000.0
    lookback_days: int = 1
    source: str = "spotquote"
    environment: str = "prd"

    def price_field(self, currency: str) -> str:
        return f"price_{currency.lower()}"

    def volume_field(self, currency: str) -> str:
        return f"volume_{currency.lower()}"

    @property
    def tick_fields(self) -> tuple[tuple[str, str], ...]:
        """Fields of a tick inside the payload's ``data`` object, with their SQL types."""
        prices = [(self.price_field(c), "double") for c in self.currencies]
        volumes = [(self.volume_field(c), "double") for c in self.currencies]
        return (("asset", "string"), *prices, *volumes, ("source_timestamp", "bigint"))


DEFAULT_CONFIG = FeedConfig()
