"""Models fitted to the archive: climate clusters, short-term forecasts, drift and gap filling."""

# Forecast models are trained on readings before this time (UTC) and evaluated on the rest.
TRAIN_TEST_CUTOFF = "2026-01-01 00:00:00"
