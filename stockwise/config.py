"""Business constants and allowed label sets.

These are parameters of the jobs; the values below are the defaults.
"""

from __future__ import annotations

# Allowed labels of the business domain, in their documented order.
EQUIPMENT_CATEGORIES = ("Camera", "Lens", "Lighting", "Audio", "Grip", "Battery", "Monitor", "Drone")
PRODUCTION_TYPES = ("Feature Film", "Television", "Commercial", "Documentary", "Music Video")
PRODUCTION_SIZES = ("Small", "Medium", "Large")
SEASONS = ("Winter", "Spring", "Summer", "Fall")

# Label given to missing production type and size during cleaning.
NO_PRODUCTION = "No Active Production"

# Forecasting.
HOLDOUT_WEEKS = 10
MA_WINDOW = 4
LAGS = (1, 2, 3, 4)

# Random forest: 200 trees, depth 12, at least 5 rows per leaf, every
# feature tried at each split, seed 42.
FOREST_TREES = 200
FOREST_DEPTH = 12
FOREST_MIN_LEAF = 5
FOREST_SEED = 42

# Inventory policy.
SERVICE_LEVEL = 0.95
RECENT_DAYS = 84          # recent-demand window: weeks strictly after latest - 84 days
COVER_WEEKS = 4           # stock target covers four weeks of recent demand

# Exploratory analysis.
OUTLIER_IQR_MULTIPLIER = 3.0
TREND_WEEKS = 8
LATE_AFTER_DAYS = 14      # a request received 14+ days after its week's Monday is late

# Keys.
SERIES_KEY = ("sku_id", "location_id")
PANEL_KEY = ("sku_id", "location_id", "week_start_date")
