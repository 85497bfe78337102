"""Statistical models for road blocks: regression, clustering, forecasting, imputation and fault detection."""
