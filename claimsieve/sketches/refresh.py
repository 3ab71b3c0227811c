"""Incremental refresh of the monthly summaries, without rescanning historical claims."""

from pyspark.sql import DataFrame

from claimsieve.operators.scratch import materialise_if_needed, scratch_scope
from claimsieve.schemas import FROM_DATE, PATIENT, PAYMENT, PROCEDURE, STATE
from claimsieve.screening.features import select_claim_features
from claimsieve.sketches.distinct import summarise_patients
from claimsieve.sketches.months import overwrite_months
from claimsieve.sketches.quantiles import summarise_payments
from claimsieve.sources.warehouse import Warehouse


def add_months(raw: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the summaries for the service months in ``raw``, preserving all other months.

    ``raw`` must contain every claim for those months, since each month is fully overwritten.
    """
    with scratch_scope(warehouse.spark):
        claims = materialise_if_needed(
            select_claim_features(raw, PROCEDURE, PAYMENT, STATE, PATIENT, FROM_DATE)
        )
        overwrite_months(warehouse["payment_summaries"], summarise_payments(claims))
        overwrite_months(warehouse["patient_summaries"], summarise_patients(claims))
