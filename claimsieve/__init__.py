"""Fraud screening of medical claims on Spark."""

from claimsieve.screening.run import Screening
from claimsieve.settings import Settings
from claimsieve.sources.warehouse import Warehouse

__all__ = ["Screening", "Settings", "Warehouse"]
