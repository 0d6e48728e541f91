"""Time-based splits, model training, hyperparameter search and model explanations."""
