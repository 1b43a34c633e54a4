"""Churn model training, scoring and explainability, and customer clustering."""
