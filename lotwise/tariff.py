"""Trading costs: broker commission and capital gains tax."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import greatest, lit


@dataclass(frozen=True)
class Tariff:
    """Commission and tax settings. Both rates are fractions, so 0.039 is 3.9%."""

    commission_rate: float = 0.039
    minimum_commission: float = 5.0
    tax_rate: float = 0.19

    def commission(self, trade_value: Column) -> Column:
        """Return the unrounded commission on a trade. A null trade value is charged the minimum."""
        return greatest(
            trade_value * self.commission_rate, lit(float(self.minimum_commission))
        )

    def tax(self, gain: Column) -> Column:
        """Return the unrounded tax on a gain. The tax is negative for a loss, which offsets other gains."""
        return gain * self.tax_rate

    def after_tax(self, gain: Column) -> Column:
        """Return a gain or loss net of tax."""
        return gain * (1 - self.tax_rate)


STANDARD_TARIFF = Tariff()
