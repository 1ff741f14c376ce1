"""Data quality: records rejected by silver, rejection reasons, and feed completeness and timeliness."""
