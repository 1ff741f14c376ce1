"""Stock reports: inventory history, reconciliation with sales, replenishment and transfers."""
