"""Answering scoring requests continuously with a saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame

from thermocast.operators.requests import valid_requests, validate_requests
from thermocast.plans.change_log import KeyedChangeLog
from thermocast.plans.model import FittedModel
from thermocast.plans.scoring import answer_requests


def answer_batches(fitted: FittedModel, answers: KeyedChangeLog, rejected: KeyedChangeLog):
    """A ``foreachBatch`` handler: answers and rejected requests of each batch.

    Both outputs are keyed change logs (by ``request_id``): each batch is
    written as a new attempt and recorded, and readers take the latest
    recorded attempt, so a batch replayed after a restart is answered once and
    nothing is deleted.  The model is loaded once, before the stream starts.
    """

    def handler(batch: DataFrame, batch_id: int) -> None:
        cached = batch.cache()
        try:
            attempt = rejected.write_batch(validate_requests(cached, fitted.settings), batch_id)
            rejected.mark_applied([batch_id], batch_id, attempt)
            answered = answer_requests(fitted, valid_requests(cached, fitted.settings))
            attempt = answers.write_batch(answered, batch_id)
            answers.mark_applied([batch_id], batch_id, attempt)
        finally:
            cached.unpersist()

    return handler
