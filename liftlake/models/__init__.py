"""Small models trained on the bronze layer: effort estimation, volume forecasting and training styles."""
