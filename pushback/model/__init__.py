"""The delay classifier: training, tuning, evaluation, and baseline models."""
