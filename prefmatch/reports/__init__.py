"""Read-only reports on the matching rules, the inputs and the two sinks. All take and return DataFrames."""
