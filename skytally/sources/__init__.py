"""Tables on shared storage: landed inputs, snapshot stores and versioned tables."""
