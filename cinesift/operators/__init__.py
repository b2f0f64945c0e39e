"""Generic DataFrame -> DataFrame operators; they take column names and thresholds as arguments."""
