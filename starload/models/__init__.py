"""Modelling jobs on warehouse data: segmentation, recommendations, forecasting and promotion effects."""
