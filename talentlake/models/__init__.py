"""Models trained on the data lake for prediction, clustering, forecasting and recommendation."""
