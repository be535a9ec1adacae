"""Financial statement models: imputation, forecasting, clustering, classification and anomalies."""
