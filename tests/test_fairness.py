import numpy as np
import pandas as pd
import pytest
from labloom.operators import fairness
from labloom.operators.metrics import binary_metrics
from labloom.queries import lab
from labloom.workspace import checkpoint
from tests.support import rows_of, to_pandas

CONFUSION_SCHEMA = (
    "attribute string, group_value string, tp bigint, fp bigint, fn bigint, tn bigint"
)
GROUP_COLUMNS = ["sex", "age_band"]


@pytest.fixture
def two_groups(frame):
    return frame(CONFUSION_SCHEMA, [("g", "A", 4, 1, 1, 4), ("g", "B", 1, 1, 1, 1)])


def test_disparities_are_ratios_to_majority_group(two_groups):
    group_b_df = fairness.compute_disparities(two_groups).where("group_value = 'B'")
    actual = {row.metric: (row.vs_majority, row.parity) for row in group_b_df.collect()}
    assert actual["tpr"] == (0.625, False) and actual["fpr"] == (2.5, False)
    assert actual["pprev"] == (1.0, True) and actual["ppr"] == (
        pytest.approx(0.4),
        False,
    )


def test_ratio_at_threshold_has_parity(frame):
    confusion_df = frame(
        CONFUSION_SCHEMA, [("g", "A", 5, 0, 0, 10), ("g", "B", 4, 0, 0, 2)]
    )
    ppr = (
        fairness.compute_disparities(confusion_df)
        .where("group_value = 'B' AND metric = 'ppr'")
        .first()
    )
    assert ppr.vs_majority != 0.8 and ppr.parity


def test_false_verdict_takes_precedence_over_null(frame):
    confusion_df = frame(
        CONFUSION_SCHEMA, [("g", "A", 4, 1, 1, 4), ("g", "B", 4, 0, 1, 0)]
    )
    verdicts_df = fairness.parity_verdicts(fairness.compute_disparities(confusion_df))
    assert rows_of(verdicts_df, "group_value", "type_1", "equalized_odds") == [
        ("A", True, True),
        ("B", False, None),
    ]


def test_confusion_gap_is_one_vs_rest_and_null_for_single_group(two_groups):
    gaps = dict(
        fairness.group_report(two_groups)
        .select("group_value", "confusion_gap")
        .collect()
    )
    assert gaps["B"] == pytest.approx([-0.15, 0.15, 0.15, -0.15])
    assert fairness.group_report(two_groups.limit(1)).first().confusion_gap is None


def test_group_values_format_whole_numbers_without_decimals(frame):
    df = frame("x double", [(-0.0,), (3e9,), (2.5,), (float("nan"),), (None,)])
    group_values = [row.x for row in fairness.to_group_values(df, ["x"]).collect()]
    assert group_values == ["0", "3000000000", "2.5", "(missing)", "(missing)"]


def _load_train_cases(spark, data_dir: str) -> pd.DataFrame:
    """Load the training cases for groups that contain both labels."""
    train_df = lab.read_binary_outcomes(spark, data_dir).where("dataset_type = 'train'")
    cases = to_pandas(
        train_df.selectExpr(
            "case_id", *GROUP_COLUMNS, "label", "probability[0] AS score"
        )
    )
    cases = cases.drop_duplicates().fillna("(missing)")
    return cases[cases.groupby(GROUP_COLUMNS).label.transform("nunique") == 2]


def _best_equalized_odds_accuracy(cases: pd.DataFrame) -> float:
    """Find the best equalized-odds accuracy by grid search over per-group two-threshold mixtures."""
    fpr_grid = np.linspace(0, 1, 1_001)
    common_tpr = np.ones_like(fpr_grid)
    for _, group in cases.groupby(GROUP_COLUMNS):
        cumulative_counts = pd.crosstab(group.score, group.label).cumsum()
        roc_points = (
            (cumulative_counts / cumulative_counts.iloc[-1]).groupby(1)[0].min()
        )
        fpr = np.r_[0, roc_points, 1]
        tpr = np.r_[0, roc_points.index, 1]
        for i, target_fpr in enumerate(fpr_grid):
            left, right = np.ix_(fpr <= target_fpr, fpr >= target_fpr)
            weight = (target_fpr - fpr[left]) / np.maximum(
                fpr[right] - fpr[left], 1e-12
            )
            common_tpr[i] = min(
                common_tpr[i], (tpr[left] + weight * (tpr[right] - tpr[left])).max()
            )
    prevalence = cases.label.mean()
    return (prevalence * common_tpr + (1 - prevalence) * (1 - fpr_grid)).max()


def _assert_equalized_odds_at_best_accuracy(cases: pd.DataFrame) -> None:
    rates = cases.pivot_table("chance", index=GROUP_COLUMNS, columns="label")
    assert (rates.max() - rates.min() < 1e-9).all()
    accuracy = np.where(cases.label == 1, cases.chance, 1 - cases.chance).mean()
    assert accuracy >= _best_equalized_odds_accuracy(cases) - 0.001
