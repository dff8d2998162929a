"""PM2.5 regression: train/test split, feature scaling, dense neural networks and tree ensembles."""
