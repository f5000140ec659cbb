"""Graph analysis of the flight network between airports."""
