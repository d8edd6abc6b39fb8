"""Each job with reference SQL returns the same rows as DuckDB over the same tables."""

import os

import pytest

from gradwise.plans import applications, credit, marketing
from oracle import assert_same

CASES = [
    (credit.quantile_bins, credit.QUANTILE_BINS_SQL),
    (credit.woe_table, credit.WOE_TABLE_SQL),
    (credit.information_value, credit.INFORMATION_VALUE_SQL),
    (credit.woe_transform, credit.WOE_TRANSFORM_SQL),
    (credit.impute_median, credit.IMPUTE_MEDIAN_SQL),
    (credit.winsorize_quantiles, credit.WINSORIZE_QUANTILES_SQL),
    (credit.drop_incomplete_rows, credit.DROP_INCOMPLETE_ROWS_SQL),
    (credit.risk_flag_rules, credit.RISK_FLAG_RULES_SQL),
    (credit.fuse_credit_tables, credit.FUSE_CREDIT_TABLES_SQL),
    (credit.fuse_by_position, credit.FUSE_BY_POSITION_SQL),
    (applications.class_balance, applications.CLASS_BALANCE_SQL),
    (applications.node_impurity, applications.NODE_IMPURITY_SQL),
    (applications.roc_curve, applications.ROC_CURVE_SQL),
    (applications.roc_auc, applications.ROC_AUC_SQL),
    (applications.pr_curve, applications.PR_CURVE_SQL),
    (applications.pr_auc, applications.PR_AUC_SQL),
    (applications.out_of_time_split, applications.OUT_OF_TIME_SPLIT_SQL),
    (applications.encode_categories, applications.ENCODE_CATEGORIES_SQL),
    (applications.fill_missing_zero, applications.FILL_MISSING_ZERO_SQL),
    (marketing.cumulative_gains, marketing.CUMULATIVE_GAINS_SQL),
    (marketing.gain_at_budget, marketing.GAIN_AT_BUDGET_SQL),
    (marketing.decile_lift, marketing.DECILE_LIFT_SQL),
    (marketing.confusion_matrix, marketing.CONFUSION_MATRIX_SQL),
    (marketing.accuracy_recall, marketing.ACCURACY_RECALL_SQL),
    (marketing.log_loss, marketing.LOG_LOSS_SQL),
    (marketing.campaign_profit, marketing.CAMPAIGN_PROFIT_SQL),
    (marketing.best_threshold, marketing.BEST_THRESHOLD_SQL),
    (marketing.map_response_label, marketing.MAP_RESPONSE_LABEL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, data_dir, job, sql):
    """The small table copy with nulls, repeated rows and repeated keys."""
    root = os.path.join(data_dir, "odd")
    assert_same(job(spark, root), root, sql, digits=6)
