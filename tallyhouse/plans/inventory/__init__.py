"""Sales, cost and stock metrics derived from time series of stock counts."""
