"""Machine learning and fuzzy matching for undeclared dangerous goods detection, class suggestion and forecasting."""
