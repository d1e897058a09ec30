"""Models trained on silver data: ozone prediction, station clustering and per-series baselines."""
