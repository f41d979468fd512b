"""Multi-step batch jobs that take DataFrames and publish results to an output directory."""
