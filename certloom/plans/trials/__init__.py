"""Synthetic data generation for test environments, and feed dry runs."""
