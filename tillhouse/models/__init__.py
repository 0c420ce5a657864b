"""Models built on warehouse data, including identity resolution, purchase prediction and demand modelling."""
