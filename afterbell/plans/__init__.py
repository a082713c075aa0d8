"""Batch jobs that apply the operators to lake tables. Every job is safe to rerun."""
