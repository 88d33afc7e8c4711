"""The stock-count mart and the monthly profit mart."""
