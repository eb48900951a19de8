"""Reports from models trained on order history: segmentation, forecasting and scoring."""
