"""gradwise: tabular risk and propensity modelling on Spark.

DataFrame operators for cleansing, leakage-safe validation splits, weight-of-evidence
scorecards, time-series features and strategy returns, exact decision trees,
second-order gradient boosting, isolation forests, per-row attributions,
cost-aware metrics and hyperparameter search, composed into credit, fraud,
marketing and trading jobs with batch and streaming scoring.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Functions of this package that run inside Python workers (Arrow-batch
    scoring, grouped tree building) are pickled with their code, so executors
    need no separate install of the package."""
    try:
        import sys

        from pyspark import cloudpickle

        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except Exception:  # an older pickler without the option: executors import the package instead
        pass


_ship_by_value()
