"""Models fitted on the silver tables: demand, stock risk, customer behaviour and basket anomalies."""
