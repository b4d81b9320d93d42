"""Jobs that train on sales history: forecasting, segmentation, recommendations and anomaly scoring."""
