"""Batch jobs: each reads its inputs, runs the operators and publishes tables to a workspace."""
