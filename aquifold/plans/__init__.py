"""Multi-step jobs that take DataFrames and write their results to an output directory. All are safe to rerun."""
