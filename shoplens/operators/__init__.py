"""The shop's operators: functions from DataFrames to DataFrames that trigger no action."""
