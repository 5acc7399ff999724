"""Rating, forecasting and segmentation models trained on a ledger."""
