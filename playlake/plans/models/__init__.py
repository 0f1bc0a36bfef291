"""Models for forecasting, engagement prediction, clustering and duplicate detection."""
