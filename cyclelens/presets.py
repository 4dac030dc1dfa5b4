"""Default codes, thresholds and horizons of the business-cycle model.

Every operator takes these as keyword arguments; the values below are the
defaults a warehouse of indicator stems uses.
"""

from __future__ import annotations

import datetime as dt

# The sixteen indicator stems of an area, in load order.
CORE_STEMS = (
    "CURV2S",
    "CURV3M",
    "JOBRT",
    "CLAIMS",
    "SENTIX",
    "ACTIDX",
    "RGDPQ",
    "CPIX",
    "RECFLG",
    "TRIGRT",
    "HSTART",
    "PERMITS",
    "CRSPRD",
    "FINCOND",
    "PAYROLL",
    "INDPROD",
)

REGIME_CODE = "RECFLG"  # 1 = recession, 0 = expansion
TRIGGER_CODE = "TRIGRT"  # recession trigger indicator
SPREAD_CODE = "CURV2S"  # yield-curve spread used for the inversion flag
NATIONAL_AREA = "NATL"  # the national aggregate, not an area of its own
TRIGGER_THRESHOLD = 0.5  # the trigger signals at this value or above
INVERSION_THRESHOLD = 0.0  # the curve is inverted below this value

# Stems left out of screening: the unemployment rate, the label source and the regime flag.
SCREENING_EXCLUDED = ("JOBRT", "TRIGRT", "RECFLG")
SCREENING_CANDIDATES = tuple(c for c in CORE_STEMS if c not in SCREENING_EXCLUDED)

LABEL_HORIZONS = (3, 6, 12)
MODEL_HORIZON = 6

# Lags of the horizon comparison, in months, and the same horizons in quarters
# for quarterly series (None: no one-month lag on a quarterly series).
LAG_MONTHS = (1, 3, 12, 36, 60, 120)
LAG_QUARTERS = (None, 1, 4, 12, 20, 40)

# Candidate model features (wide-column name -> indicator stem).
PIVOT_FEATURES = {
    "crsprd": "CRSPRD",
    "actidx": "ACTIDX",
    "claims": "CLAIMS",
    "curv2s": "CURV2S",
    "payroll": "PAYROLL",
    "indprod": "INDPROD",
}
MODEL_INPUT_SERIES = {
    "crsprd": "CRSPRD",
    "actidx": "ACTIDX",
    "claims": "CLAIMS",
    "payroll": "PAYROLL",
    "indprod": "INDPROD",
}
CANDIDATE_FEATURES = ("crsprd", "actidx", "claims", "is_inverted", "payroll", "indprod")
INITIAL_FEATURES = ("crsprd", "actidx", "claims", "is_inverted", "indprod")
FINAL_FEATURES = ("crsprd", "actidx", "claims", "indprod")

PANEL_START = dt.date(1990, 1, 31)
N_SPLITS = 5
EVENT_WINDOW_DAYS = 365
EVENT_WINDOW_MONTHS = 12
DEFAULT_AS_OF = dt.date(2026, 12, 15)

# Eras of the episode-length dashboard: name -> first start date included.
ERAS = {"since_1945": dt.date(1945, 1, 1), "since_1980": dt.date(1980, 1, 1)}

# Source labels stored in the dimensions: every series carries the first; a
# ticker whose registry source is missing gets the second.
DEFAULT_INDICATOR_SOURCE = "FRED"
DEFAULT_TICKER_SOURCE = "Yahoo Finance"
# Theme selected by default in the themed event study.
DEFAULT_THEME = "Credit Conditions"
# Deliveries from this time on count as new in the monthly risk update.
UPDATE_CUTOFF = dt.datetime(2026, 12, 10, tzinfo=dt.timezone.utc)
# Early-warning signals: name -> (flag column, series behind it), and how many months before a recession count.
SIGNALS = {"inversion": ("is_inverted", SPREAD_CODE), "trigger": ("trigger_flag", TRIGGER_CODE)}
LEAD_MONTHS = 24
