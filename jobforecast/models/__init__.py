"""Training, tuning and evaluation of application count models."""
