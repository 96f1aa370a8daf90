"""Forecasting, clustering and classification models for audit planning and record review."""
