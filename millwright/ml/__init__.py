"""Input preparation, training, scoring and evaluation for the failure classifier."""
