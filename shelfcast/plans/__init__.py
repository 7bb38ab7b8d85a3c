"""Batch jobs that read inputs from paths, chain the operators and write the results."""
