import random

import pytest
from labloom.operators.metrics import METRICS
from labloom.queries import lab, training
from tests.support import rows_of


def _score_by_share(params):
    return None, dict.fromkeys(METRICS, params["share"])


@pytest.mark.result_of(training.logistic_trials, "small")
def test_logistic_hyperparameter_search_flags_best_trial(result, spark, small_dir):
    trials = result.to_pandas().sort_values("trial")
    example_count = lab.read_labeled_examples(spark, small_dir).count()
    assert trials.trial.tolist() == list(range(1, 9)) and trials.c.is_unique
    assert trials.c.between(0.01, 10).all() and (trials.duration_s > 0).all()
    assert set(trials.test_rows) == {-(-example_count // 5)}
    assert set(trials.train_rows + trials.test_rows) == {example_count}
    assert (trials.loss == -trials.f1).all() and (
        trials.recall == trials.accuracy
    ).all()
    assert trials.index[trials.is_best].tolist() == [trials.f1.idxmax()]
    assert trials.f1.max() > 0.8
