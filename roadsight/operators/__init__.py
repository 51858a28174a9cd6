"""Generic DataFrame operators: cleaning, lookups, profiling, sampling, merging,
features, statistics, models and evaluation. None of them knows collision
column names; ``roadsight.plans`` supplies those."""
