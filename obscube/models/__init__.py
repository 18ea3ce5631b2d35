"""Baseline models for measuring a dataset's predictive power. Training and scoring both run on the cluster."""
