"""Machine learning jobs for churn, segmentation, forecasting, offers and lifetime value."""
