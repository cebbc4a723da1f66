"""ML models: payment propensity and amounts, forecasting, segmentation, recommendations and abuse scoring."""
