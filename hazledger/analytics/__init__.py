"""Analytics on the reports. Functions take DataFrames, so they work on both published tables and live views."""
