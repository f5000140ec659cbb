"""The ETL that runs every two hours: extract flights, compute the indicators, and load them."""
