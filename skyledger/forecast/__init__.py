"""Models trained on the readings: forecasting, imputation, clustering and similarity search."""
