"""Price direction classifier: per-symbol or pooled training, tuning, persistence and scoring."""
