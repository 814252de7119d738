"""Training, tuning and scoring for credit default models."""
