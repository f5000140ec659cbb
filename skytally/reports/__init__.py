"""Traffic reports for analysts and the dashboard."""
