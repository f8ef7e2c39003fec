"""Models of customer behaviour, demand and discounts, fitted on the full dataset."""
