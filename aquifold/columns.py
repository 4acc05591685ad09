"""Column names and defaults shared across the library."""

# Units: cubic metres per year, litres per person per day, and inhabitants.
MEASURES = ("annual", "per_capita", "population")

# The scarcity label is derived from per_capita, so it is excluded from the features to avoid target leakage.
FEATURES = ("annual", "population")

SEED = 42
