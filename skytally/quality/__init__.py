"""Data quality checks for the flight feed and the stored history."""
