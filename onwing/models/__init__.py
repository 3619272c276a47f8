"""Regression models for remaining useful life (RUL): distributed training, tuning, persistence and scoring."""
