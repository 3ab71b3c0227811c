"""Thresholds and weights for a screening run."""

from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class Settings:
    """Screening parameters. Monetary thresholds use decimals for exact boundary comparisons."""

    # A procedure counts as dialysis if its code has this prefix or is one of these codes.
    dialysis_prefix: str = "DIA"
    dialysis_codes: tuple[str, ...] = ("90935", "90937", "90945", "90947")
    # A payment above Q3 + fence_multiplier * IQR is flagged as upcoded.
    fence_multiplier: Decimal = Decimal("3")
    # Lower and upper bounds of the normal ratio of patient liability to payment.
    liability_band: tuple[Decimal, Decimal] = (Decimal("0.02"), Decimal("0.50"))
    # Risk score weights for a provider's median payment, flag rate and procedure variety.
    provider_weights: tuple[float, float, float] = (40.0, 40.0, 20.0)
    # Prorate the variety weight. By default only providers with the most distinct procedures get it.
    fractional_variety: bool = False
    # Anomaly score weights for a claim's payment residual, rule count and provider risk.
    claim_weights: tuple[float, float, float] = (0.50, 0.35, 0.15)
    # Number of triggered rules at which the rule component reaches its full weight.
    rule_cap: int = 5
    # Score threshold for review before calibration, and the percentile that replaces it.
    fixed_threshold: float = 0.85
    priority_percentile: Decimal = Decimal("0.99")
    # Fail on duplicate claim IDs and unparseable dates instead of tolerating them.
    strict: bool = False

    def __post_init__(self) -> None:
        if not 0 <= self.priority_percentile <= 1:
            raise ValueError(
                f"The priority percentile {self.priority_percentile} is not in 0 to 1"
            )


DEFAULTS = Settings()
