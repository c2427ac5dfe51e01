"""Models trained on reviews: training, persistence, scoring and held-out evaluation."""
