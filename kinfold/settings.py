"""Business settings that determine audience membership."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Thresholds:
    """Selection thresholds for an audience. All comparisons against them are strict.

    Attributes:
        income_threshold: estimated income above which a person qualifies.
        transaction_threshold: spend across both shops, net of returns, above which a person qualifies.
        vip_income: income above which a person may be excluded as a top earner.
        max_reject: number of highest-income rows to exclude; 0 or less disables the exclusion.
    """

    income_threshold: int = 50_000
    transaction_threshold: int = 300_000
    vip_income: int = 85_000
    max_reject: int = 200


DEFAULTS = Thresholds()
