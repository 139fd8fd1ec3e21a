"""Metrics over logged logits against their SQL statements."""

from __future__ import annotations

import pytest

from compare import assert_same, duck
from fusionframe.plans import logs

CASES = [
    (logs.accuracy, logs.ACCURACY_SQL),
    (logs.weighted_f1, logs.WEIGHTED_F1_SQL),
    (logs.classification_report, logs.CLASSIFICATION_REPORT_SQL),
    (logs.confusion_matrix, logs.CONFUSION_MATRIX_SQL),
    (logs.epoch_loss, logs.EPOCH_LOSS_SQL),
    (logs.batch_losses, logs.BATCH_LOSSES_SQL),
    (logs.training_history, logs.TRAINING_HISTORY_SQL),
    (logs.best_epoch, logs.BEST_EPOCH_SQL),
    (logs.predict_argmax, logs.ARGMAX_PREDICTIONS_SQL),
    (logs.predict_threshold, logs.THRESHOLD_PREDICTIONS_SQL),
    (logs.threshold_sweep, logs.THRESHOLD_SWEEP_SQL),
    (logs.misclassified_utterances, logs.MISCLASSIFIED_SQL),
    (logs.calibration_report, logs.CALIBRATION_SQL),
    (logs.metrics_after_corrections, logs.CORRECTED_F1_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_log_job_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir), sql)
