"""cyclelens: business-cycle and recession-risk analytics on Spark DataFrames.

Ingest and profile mixed-frequency indicator series and market prices, compare
latest values across horizons, split regime flags into episodes, run event
studies with as-of and band joins, build monthly panels with forward labels,
screen indicators by walk-forward validation, and fit, evaluate and apply a
per-area logistic risk model.
"""

__version__ = "0.1.0"
