"""Feature preparation, model fitting, grid search and evaluation."""
